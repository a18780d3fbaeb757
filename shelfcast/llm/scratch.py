"""Materialize intermediate DataFrames to shared cluster storage so they survive executor loss."""

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from shelfcast.runtime import freeing_shuffles, resolve_output_dir, get_shared_dir
from shelfcast.sources import folders

Materializer = Callable[[DataFrame], DataFrame]


def stored(df: DataFrame) -> DataFrame:
    """Materialize `df` to Parquet files that are retained until the application ends."""
    return _write(df, resolve_output_dir(df.sparkSession))


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a function like `stored` whose output is deleted when the context exits."""
    with folders.temporary(spark, get_shared_dir(spark)) as temp_dir:
        yield lambda df: _write(df, temp_dir)


def _write(df: DataFrame, output_dir: str) -> DataFrame:
    spark = df.sparkSession
    path = folders.join(output_dir, uuid.uuid4().hex)
    with freeing_shuffles(spark):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
