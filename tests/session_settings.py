"""Temporary config overrides for the SparkSession shared by all tests."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

from shelfcast.runtime import BROADCAST_BYTES, MIN_SLICE_ROWS, PERCENTILE_VALUES

# Force small tables to use the query plans for large data: slicing, salting and ranking.
LARGE_DATA_CONF = {
    MIN_SLICE_ROWS.key: "2",
    BROADCAST_BYTES.key: "0",
    PERCENTILE_VALUES.key: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@contextmanager
def configured(spark: SparkSession, overrides: Mapping[str, str]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key, None) for key in overrides}
    for key, value in overrides.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
