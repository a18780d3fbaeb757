"""Ingest workbooks and text files. Invalid values become null; bad files do not fail the job.

Each load writes accepted rows to `<name>/status=accepted`, and unreadable input, with the
rejection reason, to `<name>/status=quarantined`.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions.parsing import text_class
from shelfcast.operators.reshape import stack_tables
from shelfcast.runtime import resolve_output_dir
from shelfcast.schemas import (
    CATALOG_FILES,
    REQUEST_FILES,
    SALES_FILES,
    STOCK_FILES,
    FileLayout,
)
from shelfcast.sources.deliveries import (
    load_lines,
    load_text_files,
    load_workbooks,
    read_delivery_folder,
)
from shelfcast.sources.tables import read_table
from shelfcast.sources.text_files import split_text_records

_LAYOUTS = {
    layout.kind: layout
    for layout in (SALES_FILES, STOCK_FILES, CATALOG_FILES, REQUEST_FILES)
}


def ingest_sales_workbooks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load all sales workbooks into one typed table, keeping the source file and row number.

    Assumes the 1900 date system; `audit_workbook_deliveries` finds files that use a different one.
    """
    files = read_table(spark, data_dir, "workbook_files")
    return load_workbooks(
        files, SALES_FILES, resolve_output_dir(spark, output_dir)
    ).accepted


def ingest_stock_workbooks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load all stock workbooks into one typed table, with shop and item keys named as in sales."""
    files = read_table(spark, data_dir, "workbook_files")
    return load_workbooks(
        files, STOCK_FILES, resolve_output_dir(spark, output_dir)
    ).accepted


def ingest_sales_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load all comma-separated sales files into one typed table."""
    return _ingest_text_files(spark, data_dir, SALES_FILES, output_dir)


def ingest_catalog_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load all Windows-1251 catalog files, preserving item ids and names verbatim."""
    return _ingest_text_files(spark, data_dir, CATALOG_FILES, output_dir)


def ingest_request_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load all semicolon-separated forecast request files into one typed table."""
    return _ingest_text_files(spark, data_dir, REQUEST_FILES, output_dir)


def ingest_folder(
    spark: SparkSession,
    files_path: str,
    kind: str,
    output_dir: str,
    workbooks: bool = False,
    by_line: bool = False,
) -> DataFrame:
    """Load a directory of text files or workbooks of one kind: sales, stock, catalog or requests.

    Quoted fields may contain line breaks, so each text file is read whole and must be under 2 GB.
    With `by_line`, each line is one record, so files of any size can be split across tasks.
    Serial dates are parsed using the date system that each workbook declares.
    """
    if kind not in _LAYOUTS:
        raise ValueError(
            f"The kind of file is one of {', '.join(_LAYOUTS)}, not {kind!r}"
        )
    if by_line and workbooks:
        raise ValueError("Only text files can be read by line")
    if by_line:
        return load_lines(spark, files_path, _LAYOUTS[kind], output_dir).accepted
    load = load_workbooks if workbooks else load_text_files
    layout = replace(_LAYOUTS[kind], own_date_system=True)
    return load(
        read_delivery_folder(spark, files_path, kind), layout, output_dir
    ).accepted


def infer_csv_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each column's data type by classifying every field in the text files."""
    files = read_table(spark, data_dir, "csv_files")
    layouts = (SALES_FILES, CATALOG_FILES, REQUEST_FILES)
    class_counts = [
        F.count_if(F.col("class") == name).alias(f"n_{name}")
        for name in ("empty", "integer", "decimal", "text")
    ]
    inferred_type = (
        F.when(F.col("n_text") > 0, "string")
        .when((F.col("n_integer") > 0) & (F.col("n_decimal") == 0), "bigint")
        .otherwise("double")
    )
    return (
        stack_tables(
            "kind", {layout.kind: _classify_fields(files, layout) for layout in layouts}
        )
        .groupBy("kind", "column_name")
        .agg(*class_counts)
        .withColumn("inferred_type", inferred_type)
    )


def _ingest_text_files(
    spark: SparkSession, data_dir: str, layout: FileLayout, output_dir: str | None
) -> DataFrame:
    files = read_table(spark, data_dir, "csv_files")
    return load_text_files(
        files, layout, resolve_output_dir(spark, output_dir)
    ).accepted.drop("row_no")


def _classify_fields(files: DataFrame, layout: FileLayout) -> DataFrame:
    """Return one row per field. Headers get a null class so empty files still list columns."""
    fields = [
        F.col(f"fields.{name}").alias(header)
        for name, header in zip(layout.schema.names, layout.headers, strict=True)
    ]
    is_data = (F.col("row_no") > 0) & ~F.col("too_long")
    records = split_text_records(files, layout).withColumn("is_data", is_data)
    return records.unpivot("is_data", fields, "column_name", "text").select(
        "column_name",
        F.when(F.col("is_data"), text_class(F.col("text"))).alias("class"),
    )
