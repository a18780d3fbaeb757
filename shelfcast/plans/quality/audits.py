"""Input table profiling, join key audits and sales validation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.operators.enrichment import (
    STOCK_KEY,
    count_join_nulls,
    normalize_stock_keys,
)
from shelfcast.operators.ordered import take_first_rows
from shelfcast.operators.profiling import profile_columns
from shelfcast.operators.quality import (
    audit_key_uniqueness,
    compare_counts_by_key,
    compute_key_overlap,
    deduplicate_with_counts,
    with_failed_checks,
)
from shelfcast.operators.reshape import stack_tables
from shelfcast.operators.sketches import approximate_overlap
from shelfcast.runtime import resolve_output_path
from shelfcast.schemas import (
    NUMBERED_SALE,
    SHOP_ITEM_KEY,
    PERIOD,
    SALE,
    SALE_KEY,
    TIME_ORDER,
)
from shelfcast.sources.stages import write_with_quarantine
from shelfcast.sources.tables import read_catalog, read_sales, read_stock, read_tables

# The columns expected to uniquely identify a row in each table.
NATURAL_KEYS = {
    "shop_sales": SALE_KEY,
    "stock_gaps": ("store", "itemid", "stock_month", "stock_year"),
    "item_catalog": ("item_id",),
    "forecast_requests": (PERIOD, *SHOP_ITEM_KEY),
}
# Columns added during ingestion, which differ even between exact duplicates.
_METADATA_COLUMNS = ("row_id", "loaded_at", "request_id")


def preview_first_sales(
    spark: SparkSession, data_dir: str, n_rows: int = 7
) -> DataFrame:
    """Return the earliest `n_rows` sales, selected deterministically."""
    sales = read_sales(spark, data_dir).select(*NUMBERED_SALE.names)
    return take_first_rows(sales, TIME_ORDER, n_rows, "row_pos")


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each column's type, missing rate and distinct count for the four input tables."""
    tables = read_tables(spark, data_dir, NATURAL_KEYS)
    return stack_tables(
        "table_name", {name: profile_columns(df) for name, df in tables.items()}
    )


def repeated_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate keys in each table, which would fan out joins or double-count sales."""
    tables = read_tables(spark, data_dir, NATURAL_KEYS)
    audits = {
        name: audit_key_uniqueness(df, NATURAL_KEYS[name], _METADATA_COLUMNS)
        for name, df in tables.items()
    }
    return stack_tables("table_name", audits)


def shop_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sales and stock rows for every shop id in either table, including null."""
    tables = {
        "sales_rows": read_sales(spark, data_dir),
        "stock_rows": read_stock(spark, data_dir).withColumnRenamed("store", "shop_id"),
    }
    in_both = (F.col("sales_rows") > 0) & (F.col("stock_rows") > 0)
    return compare_counts_by_key(tables, "shop_id").withColumn("in_both", in_both)


def item_key_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the sold items found in the stock and catalog tables, comparing ids as strings."""

    def get_distinct_ids(df: DataFrame, column: str) -> DataFrame:
        return (
            df.select(column)
            .distinct()
            .select(F.col(column).cast("string").alias("item_id"))
        )

    lookup_tables = {
        "stock_gaps": get_distinct_ids(read_stock(spark, data_dir), "itemid"),
        "item_catalog": read_catalog(spark, data_dir),
    }
    overlap = compute_key_overlap(
        get_distinct_ids(read_sales(spark, data_dir), "item_id"),
        lookup_tables,
        "item_id",
    )
    return overlap.withColumnRenamed("n_base", "n_sold")


def approx_join_key_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many shop-item-month keys sales and stock share, without joining them."""
    stock = normalize_stock_keys(read_stock(spark, data_dir))
    overlap = approximate_overlap(read_sales(spark, data_dir), stock, STOCK_KEY)
    return overlap.toDF(
        "sales_rows", "stock_rows", "sales_keys", "stock_keys", "common_keys"
    )


def missing_after_joins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows added by the stock and catalog joins, and the nulls in each joined column."""
    return count_join_nulls(
        read_sales(spark, data_dir),
        read_stock(spark, data_dir),
        read_catalog(spark, data_dir),
    )


def validate_sales(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write sales to `validated_sales` as accepted or quarantined, and return the failed checks."""
    result = write_with_quarantine(
        with_failed_checks(read_sales(spark, data_dir)),
        F.col("problems") != "",
        resolve_output_path(spark, output_dir, "validated_sales"),
    )
    failed_check = F.explode(F.split("problems", ","))
    return result.quarantined.select("row_id", failed_check.alias("problem"))


def dedupe_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate sales, keeping the first row id and the occurrence count of each."""
    return deduplicate_with_counts(read_sales(spark, data_dir), SALE.names)
