"""Read and write stage tables and reports, the Parquet datasets that pass results between jobs."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfcast.runtime import map_concurrently
from shelfcast.sources import folders
from shelfcast.sources.tables import conform_to_schema

# Matches everything Spark writes to a table: part files, markers, checksums and partitions.
_TABLE_ENTRIES_GLOB = (
    "{part-*,_SUCCESS,_temporary,_*.json,.*.crc,.draft-*,.spark-staging-*,*=*}"
)
# Override cluster defaults to always replace every partition and write the _SUCCESS marker.
_FULL_OVERWRITE_OPTIONS = {
    "partitionOverwriteMode": "static",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
}
_OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"
_MOST_OPEN_FILES = 32


class IncompleteStageError(FileNotFoundError):
    """A stage table is missing, or the job that wrote it did not finish."""


class MismatchedStageError(ValueError):
    """An existing table was built from different input data or settings than the current job's."""


def safe_overwrite_writer(df: DataFrame, path: str) -> DataFrameWriter:
    """Return an overwrite-mode writer, raising if `path` contains anything other than a table."""
    if not folders.contains_only(df.sparkSession, path, _TABLE_ENTRIES_GLOB):
        raise FileExistsError(f"{path} holds something other than an earlier table")
    return df.write.mode("overwrite").options(**_FULL_OVERWRITE_OPTIONS)


@contextmanager
def without_sorting(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable concurrent output writers so tasks writing few partitions skip the sort.

    A non-zero writer limit already set on the session is left unchanged.
    """
    was_disabled = spark.conf.get(_OPEN_FILES) == "0"
    if was_disabled:
        spark.conf.set(_OPEN_FILES, _MOST_OPEN_FILES)
    try:
        yield
    finally:
        if was_disabled:
            spark.conf.set(_OPEN_FILES, "0")


def write_stage(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write `df` to `path`, overwriting any existing table, and read it back."""
    safe_overwrite_writer(df, path).partitionBy(*partition_by).parquet(path)
    return (
        df.sparkSession.read.schema(df.schema).parquet(path).to(df.schema.toNullable())
    )


def write_reports(
    spark: SparkSession, output_dir: str, **reports: Callable[[], DataFrame]
) -> dict[str, DataFrame]:
    """Build and write reports concurrently to `<output_dir>/<name>`, and return them by name."""
    report_dfs = map_concurrently(
        spark,
        lambda name: write_stage(reports[name](), folders.join(output_dir, name)),
        reports,
    )
    return dict(zip(reports, report_dfs, strict=True))


def is_committed(spark: SparkSession, path: str) -> bool:
    """Return whether the table at `path` has a `_SUCCESS` commit marker."""
    return folders.exists(spark, folders.join(path, "_SUCCESS"))


def read_stage(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a committed stage table and conform it to `schema`."""
    if not is_committed(spark, path):
        raise IncompleteStageError(f"No finished table at {path}")
    if folders.contains_only(spark, path, "{_*,.*}"):
        # An empty partitioned table has no data files to infer the schema from.
        return spark.read.schema(schema).parquet(path)
    return conform_to_schema(spark.read.parquet(path), schema, path)


@dataclass(frozen=True)
class ValidatedRows:
    """The accepted and quarantined rows of a validated load."""

    accepted: DataFrame
    quarantined: DataFrame


def write_with_quarantine(
    df: DataFrame, is_invalid: Column, path: str
) -> ValidatedRows:
    """Write valid rows to `status=accepted` and invalid rows to `status=quarantined`.

    Both partitions are written in a single pass and commit, so every row ends up in exactly one.
    """
    status = F.when(is_invalid, "quarantined").otherwise("accepted")
    with without_sorting(df.sparkSession):
        staged_df = write_stage(
            df.withColumn("status", status), path, partition_by=["status"]
        )
    return ValidatedRows(
        accepted=staged_df.filter(F.col("status") == "accepted").drop("status"),
        quarantined=staged_df.filter(F.col("status") == "quarantined").drop("status"),
    )
