"""Readers for the input tables, each a file or directory at `<data_dir>/<table>.parquet`."""

from collections.abc import Collection, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfcast.runtime import map_concurrently
from shelfcast.schemas import INPUT_TABLES
from shelfcast.sources import folders


class SchemaError(ValueError):
    """A table is missing required columns."""


def require_columns(df: DataFrame, names: Sequence[str], source_name: str) -> None:
    """Raise a `SchemaError` listing any missing columns; `source_name` labels the message."""
    missing = [name for name in names if name not in df.columns]
    if missing:
        raise SchemaError(f"Missing from {source_name}: {', '.join(missing)}")


def conform_to_schema(df: DataFrame, schema: StructType, source_name: str) -> DataFrame:
    """Select and cast columns to match `schema`; raise on missing columns rather than null-fill."""
    require_columns(df, schema.names, source_name)
    return df if df.schema == schema else df.to(schema)


def table_path(data_dir: str, name: str) -> str:
    return folders.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table and conform it to its declared schema."""
    path = table_path(data_dir, name)
    return conform_to_schema(spark.read.parquet(path), INPUT_TABLES[name], path)


def read_tables(
    spark: SparkSession, data_dir: str, names: Collection[str]
) -> dict[str, DataFrame]:
    """Read input tables by name, listing their files and validating their schemas concurrently."""
    tables = map_concurrently(spark, partial(read_table, spark, data_dir), names)
    return dict(zip(names, tables, strict=True))


def listing_checksum(spark: SparkSession, data_dir: str, names: Collection[str]) -> int:
    """Return a checksum that changes when a file in these tables is added, removed or rewritten."""
    return files_checksum(spark, [table_path(data_dir, name) for name in names])


def files_checksum(spark: SparkSession, paths: list[str]) -> int:
    """Hash the path, size and modification time of all files under the given paths or globs."""
    files = spark.read.load(paths, format="binaryFile", recursiveFileLookup=True)
    [(checksum,)] = files.agg(
        F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
    ).collect()
    return checksum


def conform_to_input_schema(df: DataFrame, name: str) -> DataFrame:
    """Conform `df` to the declared schema of the named input table."""
    return conform_to_schema(df, INPUT_TABLES[name], name)


def read_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "shop_sales")


def read_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stock_gaps")


def read_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "item_catalog")


def read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "forecast_requests")
