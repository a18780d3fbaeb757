"""Prepare text corpora for language model training: filter, deduplicate, mix, encode and shard.

Every operator takes a DataFrame of documents with an integer `doc_id` and a `text` column; some
also use `lang` or `source`. Unless documented otherwise, all operators follow these rules:

- Rows with a null `doc_id` are dropped. Null text is treated as an empty string.
- Texts are never truncated. A task needs roughly 40x the size of the longest text in memory.
- Other columns are never referenced by name, so they can have any name.
- Empty input produces an empty result with the usual schema.
- The input may be scanned more than once, so it should be materialized.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
