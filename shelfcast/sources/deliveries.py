"""Ingestion of delivered files into tables, with a quarantine for invalid records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.schemas import FileLayout
from shelfcast.sources import folders
from shelfcast.sources.file_order import with_file_id
from shelfcast.sources.stages import ValidatedRows, write_with_quarantine
from shelfcast.sources.text_files import (
    read_line_records,
    parse_text_files,
    cast_records,
)
from shelfcast.sources.workbooks import parse_workbooks

_TEXT_QUARANTINE_COLUMNS = ["file_id", "row_no", "problem", "record"]


def read_delivery_folder(spark: SparkSession, path: str, kind: str) -> DataFrame:
    """Read the files under a path or glob, one per row, with the `DELIVERED_FILES` schema.

    File IDs are assigned in path order, which is treated as the delivery order.
    """
    files = with_file_id(
        spark.read.format("binaryFile").load(path), path, spread_by=["path"]
    )
    return files.select(
        "file_id",
        F.lit(kind).alias("kind"),
        F.substring_index("path", "/", -1).alias("file_name"),
        "content",
    )


def load_workbooks(
    files: DataFrame, layout: FileLayout, output_dir: str
) -> ValidatedRows:
    """Load workbooks of one kind into `<kind>_workbooks`, quarantining unreadable files."""
    path = folders.join(output_dir, f"{layout.kind}_workbooks")
    return _write_parsed_rows(
        parse_workbooks(files, layout), layout, path, ["file_id", "problem"]
    )


def load_text_files(
    files: DataFrame, layout: FileLayout, output_dir: str
) -> ValidatedRows:
    """Load text files of one kind into `<kind>_csv`, quarantining overlong records."""
    path = folders.join(output_dir, f"{layout.kind}_csv")
    return _write_parsed_rows(
        parse_text_files(files, layout), layout, path, _TEXT_QUARANTINE_COLUMNS
    )


def load_lines(
    spark: SparkSession, path: str, layout: FileLayout, output_dir: str
) -> ValidatedRows:
    """Like `load_text_files`, but read line-delimited files of any size directly from `path`."""
    parsed_df = cast_records(read_line_records(spark, path, layout), layout)
    return _write_parsed_rows(
        parsed_df,
        layout,
        folders.join(output_dir, f"{layout.kind}_csv"),
        _TEXT_QUARANTINE_COLUMNS,
    )


def _write_parsed_rows(
    parsed_df: DataFrame, layout: FileLayout, path: str, quarantine_cols: list[str]
) -> ValidatedRows:
    validated = write_with_quarantine(parsed_df, F.isnotnull("problem"), path)
    return ValidatedRows(
        accepted=validated.accepted.select("file_id", "row_no", *layout.schema.names),
        quarantined=validated.quarantined.select(*quarantine_cols),
    )
