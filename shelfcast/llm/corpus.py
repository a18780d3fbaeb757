"""Helpers to read corpus tables, project operator inputs and join results back to the full rows."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.sources.tables import require_columns, table_path

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_REQUIRED_COLUMNS = {
    "documents": ("doc_id", "text"),
    "benchmark": ("item_id", "text"),
    "labels": ("doc_id", "quality", "toxic"),
}


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the `documents`, `benchmark` or `labels` table and validate its required columns."""
    path = table_path(data_dir, name)
    df = spark.read.parquet(path)
    require_columns(df, _REQUIRED_COLUMNS[name], path)
    return df


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents")


def select_texts(docs: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select `doc_id`, `text` (null as empty) and `extra_cols` from rows with a non-null ID."""
    return docs.filter(F.col("doc_id").isNotNull()).select(
        F.col("doc_id").cast("long").alias("doc_id"),
        text_or_empty().alias("text"),
        *extra_cols
    )


def text_or_empty() -> Column:
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def null_safe_key(name: str) -> Column:
    """Wrap a column such as `lang` in a struct for use as a null-safe join key."""
    return F.struct(F.col(name).cast("string").alias("name")).alias(name)


def text_digest() -> Column:
    """Return the 128-bit MD5 digest of the text."""
    return F.unhex(F.md5(text_or_empty()))


def token_count(column: str | None = None) -> Column:
    """Return `column` with null and negative counts as 0, or the word count if it is omitted."""
    count = (
        F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN))
        if column is None
        else F.col(column)
    )
    return F.greatest(count.cast("long"), F.lit(0))


def row_hash() -> Column:
    """Hash all columns to distinguish non-identical rows that share a `doc_id`."""
    metadata_json = F.to_json(F.struct("*").dropFields("text"))
    return F.xxhash64("text", F.isnull("text"), metadata_json).alias("row_hash")


def join_decisions(
    docs: DataFrame, decisions: DataFrame, *extra_cols: str
) -> DataFrame:
    """Return one row of `docs` per row of `decisions`, joined on `doc_id` and `row_hash`.

    The `extra_cols` of `decisions` are appended, replacing any columns with the same name.
    """
    join_keys = ["doc_id", "row_hash"]
    rows = select_texts(docs, row_hash(), F.struct("*").alias("row")).drop("text")
    joined = rows.dropDuplicates(join_keys).join(
        decisions.select(*join_keys, *extra_cols), join_keys
    )
    if extra_cols:
        joined = joined.withColumn("row", F.col("row").dropFields(*extra_cols))
    return joined.select("row.*", *extra_cols)


def filter_by_doc_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the rows of `docs` whose `doc_id` appears in `ids`, unchanged."""
    doc_ids = ids.select("doc_id").alias("wanted")
    join_condition = F.col("docs.doc_id") == F.col("wanted.doc_id")
    return docs.alias("docs").join(doc_ids, join_condition, "left_semi")
