"""File ID assignment for raw files, whose names are the only record of delivery order."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.operators.encoding import with_lexicographic_rank
from shelfcast.operators.lookups import Lookup, attach


def with_file_id(df: DataFrame, path: str, spread_by: Sequence[str]) -> DataFrame:
    """Add a zero-based `file_id`, ordered by file path, to rows read from the files under `path`.

    The same files get the same IDs regardless of their parent directory.
    """
    file_path_col = F.col("_metadata.file_path").alias("_file")
    paths_df = (
        df.sparkSession.read.format("binaryFile").load(path).select(file_path_col)
    )
    ranked_df = with_lexicographic_rank(paths_df, "_file", "file_id")
    id_lookup = Lookup.computed(
        ranked_df.withColumn("file_id", F.col("file_id").cast("bigint")), ["_file"]
    )
    return attach(df.select("*", file_path_col), id_lookup, spread_by=spread_by).drop(
        "_file"
    )
