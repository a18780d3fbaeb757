"""Sales aggregations, including the shop and brand statistics used as model features."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.numeric import total
from shelfcast.operators.lookups import Lookup
from shelfcast.runtime import run_concurrently
from shelfcast.schemas import UNITS

STATISTICS = (
    "unique_items_per_shop",
    "total_sales_per_shop",
    "unique_items_per_brand",
    "total_sales_per_brand",
    "avg_price_per_brand",
    "avg_discount_per_brand",
)


def sum_units_by(sales: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum net `units` grouped by `keys`, dropping rows with a null key."""
    return sales.dropna(subset=keys).groupBy(*keys).agg(total(UNITS).alias("units"))


def shop_statistics(sales: DataFrame) -> DataFrame:
    """Compute the distinct item count and net units per shop.

    Spark counts distinct items by shuffling on shop and item, so a large shop does not cause skew.
    """
    return (
        sales.filter(F.isnotnull("shop_id"))
        .groupBy("shop_id")
        .agg(
            F.count_distinct("item_id").alias("unique_items_per_shop"),
            total(UNITS).alias("total_sales_per_shop"),
        )
    )


def brand_statistics(sales: DataFrame) -> DataFrame:
    """Compute each brand's distinct item count, net units, and mean price and discount per row."""
    return (
        sales.filter(F.isnotnull("brand_id"))
        .groupBy("brand_id")
        .agg(
            F.count_distinct("item_id").alias("unique_items_per_brand"),
            total(UNITS).alias("total_sales_per_brand"),
            F.avg("item_price").alias("avg_price_per_brand"),
            F.avg("discamount").alias("avg_discount_per_brand"),
        )
    )


def fit_statistics(train_df: DataFrame) -> list[Lookup]:
    """Build shop and brand lookups from training data, to `attach` without target leakage."""
    return run_concurrently(
        train_df.sparkSession,
        lambda: Lookup.computed(shop_statistics(train_df), ["shop_id"]),
        lambda: Lookup.computed(brand_statistics(train_df), ["brand_id"]),
    )
