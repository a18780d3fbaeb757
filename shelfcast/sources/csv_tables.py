"""Readers and writers for directories of well-formed CSV: exchange tables and forecast files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from shelfcast.functions.parsing import is_utf8, transcode_latin1
from shelfcast.sources.stages import (
    IncompleteStageError,
    is_committed,
    safe_overwrite_writer,
)
from shelfcast.sources.tables import require_columns

_DIALECT = {
    "header": True,
    "escape": '"',
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    separator: str = ",",
    encoding: str = "utf-8",
    line_breaks: bool = True,
) -> DataFrame:
    """Read CSV files with a header row. Empty fields are read as null.

    With a `schema`, a mismatched header or value fails the job; without one, types are inferred
    in an extra pass. Files are splittable only if the schema has no string columns or
    `line_breaks` is false (no quoted newlines). For malformed input, use `text_files`.
    """
    reader = spark.read.options(
        **_DIALECT,
        sep=separator,
        encoding="UTF-8" if is_utf8(encoding) else "ISO-8859-1",
        multiLine=line_breaks and (schema is None or bool(_text_columns(schema))),
        mode="FAILFAST",
        enforceSchema=False,
    )
    df = reader.csv(path, schema=schema, inferSchema=schema is None)
    if is_utf8(encoding):
        return df
    decoded_names = [name.encode("iso-8859-1").decode(encoding) for name in df.columns]
    decoded_cols = {
        name: transcode_latin1(F.col(f"`{name}`"), encoding)
        for name in _text_columns(df.schema)
    }
    return df.withColumns(decoded_cols).toDF(*decoded_names)


def read_csv_stage(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a committed CSV stage with the given schema. Values must not contain line breaks."""
    if not is_committed(spark, path):
        raise IncompleteStageError(f"No finished table at {path}")
    require_columns(spark.read.options(**_DIALECT).csv(path), schema.names, path)
    return read_csv(spark, path, schema, line_breaks=False)


def write_csv(df: DataFrame, path: str) -> DataFrame:
    """Write `df` as CSV files with headers, overwriting any existing table.

    Returns the rows as read back from the files.
    """
    whitespace_options = {
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    }
    safe_overwrite_writer(df, path).options(**_DIALECT, **whitespace_options).csv(path)
    return read_csv(df.sparkSession, path, df.schema)


def write_submission(
    forecasts: DataFrame, path: str, single_file: bool = False
) -> DataFrame:
    """Write the forecast file with the header `ID,item_cnt_month` and read it back.

    `single_file` writes from one partition, for consumers that cannot read multiple part files.
    """
    submission_df = forecasts.select(F.col("request_id").alias("ID"), "item_cnt_month")
    stored_df = write_csv(
        submission_df.repartition(1) if single_file else submission_df, path
    )
    return stored_df.withColumnRenamed("ID", "request_id")


def _text_columns(schema: StructType) -> list[str]:
    return [column.name for column in schema if isinstance(column.dataType, StringType)]
