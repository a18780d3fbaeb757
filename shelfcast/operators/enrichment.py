"""Enrich sales with stock-out and catalogue data."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.numeric import percent, total
from shelfcast.functions.parsing import exact_id, parse_number
from shelfcast.operators.encoding import with_lexicographic_rank
from shelfcast.operators.lookups import Lookup, attach, join_sparse_lookup
from shelfcast.operators.reshape import explode_records
from shelfcast.runtime import checkpoint_df, ensure_parallelism, run_concurrently
from shelfcast.schemas import PERIOD, STOCK_DAYS, STRING

STOCK_KEY = ("shop_id", "item_id", "sale_month", "sale_year")
UNKNOWN_CATEGORY = {"item_category_id": -1, "category_name": "unknown"}

_STOCK_COLUMN_MAPPING = {
    "store": "shop_id",
    "itemid": "item_id",
    "stock_month": "sale_month",
    "stock_year": "sale_year",
}


def normalize_stock_keys(stock: DataFrame) -> DataFrame:
    """Rename the stock join keys to match the sales schema and drop rows with null keys."""
    renamed = stock.withColumnsRenamed(_STOCK_COLUMN_MAPPING)
    return renamed.select(*STOCK_KEY, STOCK_DAYS).dropna(subset=STOCK_KEY)


def parse_stock_days(stock: DataFrame) -> DataFrame:
    """Apply `normalize_stock_keys` and parse the stock-out days if they are a string column."""
    normalized = normalize_stock_keys(stock)
    if normalized.schema[STOCK_DAYS].dataType != STRING:
        return normalized
    return normalized.withColumn(STOCK_DAYS, parse_number(F.col(STOCK_DAYS)))


def normalize_catalog_keys(catalog: DataFrame) -> DataFrame:
    """Convert catalogue item ids to the numeric sales join key, dropping null or invalid ids."""
    return catalog.select(
        exact_id(F.col("item_id")).alias("item_id"),
        "brand_id",
        "item_category_id",
        F.col("item_category").alias("category_name"),
    ).filter(F.isnotnull("item_id"))


def select_item_categories(catalog: DataFrame) -> DataFrame:
    """Select each item's category columns, omitting `brand_id` because sales have their own."""
    return normalize_catalog_keys(catalog).drop("brand_id")


def build_category_dictionary(sales: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the category names of sold items with their `code` and joined row count, `n_rows`."""
    sales_counts = sales.groupBy("item_id").agg(F.count("*").alias("n_sales"))
    catalog_counts = (
        select_item_categories(catalog).groupBy("item_id", "category_name").count()
    )
    category_counts = (
        sales_counts.join(catalog_counts, "item_id", "left")
        .fillna({"category_name": UNKNOWN_CATEGORY["category_name"], "count": 1})
        .groupBy("category_name")
        .agg(F.sum(F.col("n_sales") * F.col("count")).alias("n_rows"))
    )
    ranked = with_lexicographic_rank(
        checkpoint_df(category_counts), "category_name", "code"
    )
    return ranked.select("category_name", "code", "n_rows")


def clean_sales(
    sales: DataFrame,
    stock: DataFrame,
    catalog: DataFrame,
    spread_by: Sequence[str] = ("row_id",),
) -> DataFrame:
    """Enrich sales with stock-out days, category id and category code.

    Left joins keep every sale, with one row per combination of stock and catalogue matches.
    Category names are encoded before the join to avoid shuffling the strings with the sales.
    `sales` is scanned more than once, so it should be materialized.
    """

    def build_catalog_lookup() -> tuple[Lookup, Column]:
        categories = build_category_dictionary(sales, catalog).drop("n_rows")
        codes = Lookup.computed(categories, ["category_name"])
        encoded = attach(select_item_categories(catalog), codes, spread_by=["item_id"])
        lookup_df = encoded.select(
            "item_id", "item_category_id", F.col("code").alias("item_category")
        )
        unknown_df = codes.rows.filter(
            F.col("category_name") == UNKNOWN_CATEGORY["category_name"]
        )
        return (
            Lookup.computed(lookup_df, ["item_id"]),
            unknown_df.select("code").scalar(),
        )

    stock_lookup, (catalog_lookup, unknown_code) = run_concurrently(
        sales.sparkSession,
        lambda: Lookup.stored(parse_stock_days(stock), STOCK_KEY),
        build_catalog_lookup,
    )
    unknown_id = F.lit(UNKNOWN_CATEGORY["item_category_id"])
    # Few periods per task keeps the file count low, while a skewed period still spans many tasks.
    facts = ensure_parallelism(sales, PERIOD, *spread_by, in_order=True)
    with_stock = join_sparse_lookup(facts, stock_lookup, spread_by)
    return attach(with_stock, catalog_lookup, spread_by=spread_by).withColumns(
        {
            "item_category_id": F.coalesce("item_category_id", unknown_id),
            "item_category": F.coalesce("item_category", unknown_code),
        }
    )


def count_join_nulls(
    sales: DataFrame, stock: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Count total, unmatched and null rows for each column the stock and catalogue joins add.

    Each side is pre-aggregated by join key and the counts are multiplied, which measures the
    fan-out from duplicate keys without materializing it.
    """
    stock_counts = (
        normalize_stock_keys(stock)
        .groupBy(*STOCK_KEY)
        .agg(F.count("*").alias("matches"), F.count(STOCK_DAYS).alias("with_days"))
    )
    catalog_counts = (
        select_item_categories(catalog)
        .groupBy("item_id")
        .agg(
            F.count("*").alias("matches"),
            F.count("item_category_id").alias("with_id"),
            F.count("category_name").alias("with_name"),
        )
    )
    matches = F.col("matches")
    n_sales = F.col("n_sales")
    n_rows = F.col("n_rows")
    fanout = F.coalesce(matches, F.lit(1))
    item_counts = (
        sales.groupBy(*STOCK_KEY)
        .agg(F.count("*").alias("n_sales"))
        .join(stock_counts, list(STOCK_KEY), "left")
        .groupBy("item_id")
        .agg(
            F.sum(n_sales).alias("n_sales"),
            F.sum(n_sales * fanout).alias("n_rows"),
            F.sum(n_sales * matches).alias("with_stock"),
            F.sum(n_sales * F.col("with_days")).alias("with_days"),
        )
        .join(catalog_counts, "item_id", "left")
    )
    n_joined = total(n_rows * fanout)
    counts_by_column = {
        STOCK_DAYS: (F.col("with_stock") * fanout, F.col("with_days") * fanout),
        "item_category_id": (n_rows * matches, n_rows * F.col("with_id")),
        "item_category": (n_rows * matches, n_rows * F.col("with_name")),
    }
    records = [
        {
            "column_name": name,
            "n_sales": total(n_sales),
            "n_rows": n_joined,
            "n_unmatched": n_joined - total(n_matched),
            "n_null": n_joined - total(n_non_null),
        }
        for name, (n_matched, n_non_null) in counts_by_column.items()
    ]
    return item_counts.agg(explode_records(records)).withColumn(
        "null_pct", percent(F.col("n_null"), n_rows)
    )
