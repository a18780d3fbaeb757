"""Compact integer codes for the most frequent words in a corpus."""

from collections.abc import Callable, Iterator
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.blocks import BLOCK_BYTES
from shelfcast.llm.scratch import workspace
from shelfcast.llm.words import HashedWords, rebatch_by_bytes


class Vocabulary(NamedTuple):
    """Hashes of the `n_listed` most frequent words, out of `n_distinct` in the corpus."""

    listed: Broadcast
    n_listed: int
    n_distinct: int
    n_words: int

    def ranks(self, hashes: np.ndarray) -> np.ndarray:
        """Return each word's zero-based frequency rank, or -1 if it is out of vocabulary."""
        return self.listed.value.get_indexer(hashes.view(np.int64))


def build_vocabulary(
    texts: DataFrame, tokenize: Callable[[pa.Array], HashedWords], max_size: int
) -> Vocabulary:
    """Count all words and keep those above the lowest frequency cutoff that fits `max_size`."""
    spark = texts.sparkSession
    batch_bytes = BLOCK_BYTES.of(spark)

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches, batch_bytes):
            codes, words = pd.factorize(tokenize(batch["text"]).hashes.view(np.int64))
            yield pa.record_batch({"word": words, "n": np.bincount(codes)})

    with workspace(spark) as store:
        partial_counts = texts.select("text").mapInArrow(
            count_words, "word long, n long"
        )
        counts = store(partial_counts.groupBy("word").agg(F.sum("n").alias("n")))
        # Safe to collect: a corpus of T words has fewer than sqrt(2T) distinct frequencies.
        histogram = sorted(counts.groupBy("n").count().collect(), reverse=True)
        vocab_sizes = accumulate(n_words for _, n_words in histogram)
        cutoff = next(
            (n for (n, _), size in zip(histogram, vocab_sizes) if size > max_size), 0
        )
        top_words = counts.where(F.col("n") > cutoff).toArrow()
    ranked = top_words.sort_by([("n", "descending"), ("word", "ascending")])[
        "word"
    ].to_numpy()
    return Vocabulary(
        listed=spark.sparkContext.broadcast(pd.Index(ranked)),
        n_listed=len(ranked),
        n_distinct=sum(n_words for _, n_words in histogram),
        n_words=sum(n * n_words for n, n_words in histogram),
    )


def build_ngram_contexts(
    codes: np.ndarray, bounds: np.ndarray, order: int, start_code: int, end_code: int
) -> tuple[list[np.ndarray], np.ndarray]:
    """Append `end_code` to each text and return token columns for lags 0 to `order - 1`.

    Each text is left-padded with `start_code`. The updated text offsets are also returned.
    """
    columns = [np.insert(codes, bounds[1:], end_code)]
    bounds = bounds + np.arange(len(bounds))
    for _ in range(order - 1):
        columns.append(np.roll(columns[-1], 1))
        columns[-1][bounds[:-1]] = start_code
    return columns, bounds
