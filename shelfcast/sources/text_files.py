"""Parse delimited text files into typed records entirely within the JVM."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions.parsing import decode_text, parse_as
from shelfcast.operators.ordered import OrderedRows
from shelfcast.runtime import in_scratch, repartition_by_hash
from shelfcast.schemas import FileLayout
from shelfcast.sources.file_order import with_file_id

# Number of consecutive records kept in the same partition when files are repartitioned.
_RECORDS_PER_CHUNK = 256


def split_text_records(files_df: DataFrame, layout: FileLayout) -> DataFrame:
    """Split files of `layout.kind` into one row per non-empty record; the header is `row_no` 0.

    `fields` holds the unquoted text of each declared column, or null if empty or missing, and
    `too_long` flags records with more fields than the header. The task reading a file only finds
    record boundaries. Fields are parsed after a shuffle, so even a single large file is processed
    in parallel across the cluster.
    """
    pattern = rf'(?:[^"\r\n]++|{_quoted_field_pattern(layout)}|"|\r(?!\n))++'
    text = decode_text(F.col("content"), layout.encoding)
    records_df = files_df.filter(F.col("kind") == layout.kind).select(
        "file_id",
        F.posexplode(F.regexp_extract_all(text, F.lit(pattern), 0)).alias(
            "row_no", "record"
        ),
    )
    chunk_id = F.floor(F.col("row_no") / _RECORDS_PER_CHUNK)
    return _with_parsed_fields(
        repartition_by_hash(records_df, "file_id", chunk_id), layout
    )


def read_line_records(spark: SparkSession, path: str, layout: FileLayout) -> DataFrame:
    """Read line-delimited files at `path` into the same format as `split_text_records`.

    No task loads a whole file, so files can be any size, but fields cannot contain line breaks.
    """
    line = decode_text(F.col("value").cast("binary"), layout.encoding)
    raw_df = spark.read.text(path, lineSep="\n").select(
        "_metadata",
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("place"),
        F.regexp_replace(line, r"\r\z", "").alias("record"),
    )
    lines_df = with_file_id(raw_df, path, spread_by=["record"]).drop("_metadata")
    # Materialize so the nondeterministic `place` IDs stay the same across passes.
    staged = in_scratch(lines_df.filter(F.col("record") != ""))
    numbered = OrderedRows.of(
        staged, ["block", "place"], keys=["file_id"]
    ).with_position("row_no")
    return _with_parsed_fields(numbered.rows.drop("block", "place"), layout)


def parse_text_files(files_df: DataFrame, layout: FileLayout) -> DataFrame:
    """Split a DataFrame of files into records and cast them with `cast_records`."""
    return cast_records(split_text_records(files_df, layout), layout)


def cast_records(records_df: DataFrame, layout: FileLayout) -> DataFrame:
    """Cast non-header records to the layout's schema, keeping `file_id` and `row_no`.

    Rows with too many fields or a null required value get a `problem` and keep their raw `record`.
    """
    typed_columns = {
        field.name: parse_as(F.col(f"fields.{field.name}"), field.dataType)
        for field in layout.schema
    }
    error_reason = F.when(F.col("too_long"), "more fields than the header")
    for name in layout.required:
        error_reason = error_reason.when(typed_columns[name].isNull(), f"no {name}")
    return records_df.filter(F.col("row_no") > 0).select(
        "file_id",
        "row_no",
        *(column.alias(name) for name, column in typed_columns.items()),
        error_reason.alias("problem"),
        F.when(error_reason.isNotNull(), F.col("record")).alias("record"),
    )


def _with_parsed_fields(records_df: DataFrame, layout: FileLayout) -> DataFrame:
    field_pattern = (
        rf"{_quoted_field_pattern(layout)}|[^{re.escape(layout.separator)}]++"
    )
    separators = F.regexp_replace("record", field_pattern, "")
    string_schema = ", ".join(f"{name} string" for name in layout.schema.names)
    return records_df.withColumns(
        {
            "fields": F.from_csv(
                "record", string_schema, {"sep": layout.separator, "escape": '"'}
            ),
            "too_long": F.length(separators) >= len(layout.schema),
        }
    )


def _quoted_field_pattern(layout: FileLayout) -> str:
    """Return a regex for a quoted field. Quotes that appear in an unquoted field are literal."""
    return rf'(?<![^{re.escape(layout.separator)}\n])"(?:[^"]++|"")*+"'
