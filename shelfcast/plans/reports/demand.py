"""Effects of promotions, prices and stock-outs on demand. Sales are aggregated before joins."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions.dates import first_of_month
from shelfcast.functions.numeric import clip, total
from shelfcast.operators.enrichment import (
    STOCK_KEY,
    UNKNOWN_CATEGORY,
    normalize_catalog_keys,
    parse_stock_days,
)
from shelfcast.schemas import SHOP_ITEM_KEY, STOCK_DAYS, UNITS
from shelfcast.sources.tables import read_catalog, read_sales, read_stock

_MAX_DAYS_IN_MONTH = 31


def promo_uplift_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean units per sale with and without a promotion, and their ratio, by category.

    An item listed in several categories counts once in each. Sales are pre-aggregated per item,
    so best sellers do not skew the join.
    """
    flags = {"promo": 1, "regular": 0}
    units = {
        kind: F.when(F.col("promo") == flag, F.col(UNITS))
        for kind, flag in flags.items()
    }
    per_item = (
        read_sales(spark, data_dir)
        .filter(F.isnotnull(UNITS) & F.col("promo").isin(*flags.values()))
        .groupBy("item_id")
        .agg(
            *(F.count(value).alias(f"n_{kind}") for kind, value in units.items()),
            *(F.sum(value).alias(f"units_{kind}") for kind, value in units.items()),
        )
    )
    return (
        _join_categories(per_item, read_catalog(spark, data_dir))
        .groupBy("item_category_id")
        .agg(
            *(F.sum(f"n_{kind}").alias(f"n_{kind}") for kind in flags),
            *(
                F.try_divide(F.sum(f"units_{kind}"), F.sum(f"n_{kind}")).alias(
                    f"mean_{kind}"
                )
                for kind in flags
            ),
        )
        .withColumn("uplift", F.try_divide("mean_promo", "mean_regular"))
    )


def price_response_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the price elasticity of units per sale for each category.

    `elasticity` is the slope of log units on log net price (price minus discount). It is estimated
    within each shop-item pair, so expensive slow-moving items are not mistaken for a price effect.
    Returns, free items and pairs with a constant price are uninformative and are excluded.
    Days without sales are not observed, so the slope understates the response of total demand.
    """
    net_price = F.col("item_price") - F.coalesce("discamount", F.lit(0.0))
    log_units = F.ln(UNITS)
    log_price = F.ln(net_price)
    sum_exprs = [
        F.sum(name).alias(name) for name in ("n_pairs", "n_sales", "sxy", "sxx")
    ]
    per_item = (
        read_sales(spark, data_dir)
        .dropna(subset=SHOP_ITEM_KEY)
        .filter((F.col(UNITS) > 0) & (net_price > 0))
        .groupBy(*SHOP_ITEM_KEY)
        .agg(
            F.lit(1).alias("n_pairs"),
            F.count("*").alias("n_sales"),
            F.regr_sxy(log_units, log_price).alias("sxy"),
            F.regr_sxx(log_units, log_price).alias("sxx"),
            (F.min(net_price) < F.max(net_price)).alias("was_repriced"),
        )
        .filter("was_repriced")
        .groupBy("item_id")
        .agg(*sum_exprs)
    )
    return (
        _join_categories(per_item, read_catalog(spark, data_dir))
        .groupBy("item_category_id")
        .agg(*sum_exprs)
        .withColumn("elasticity", F.try_divide("sxy", "sxx"))
        .drop("sxy", "sxx")
    )


def stockout_demand_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean monthly units per shop-item pair, grouped by whole days out of stock.

    Months that appear only in the stock table count as 0 units.
    """
    monthly = _aggregate_units_and_stockout_days(
        read_sales(spark, data_dir), read_stock(spark, data_dir)
    )
    return monthly.groupBy("out_days").agg(
        F.count("*").alias("n_keys"), F.avg("units").alias("mean_units")
    )


def stockout_lost_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate units lost to stock-outs per shop-item pair from its in-stock daily sales rate.

    Each pair's date range spans its first to last month with a sale or stock-out. Recorded sales,
    and therefore forecasts, understate demand by `lost_units`, which is null if the pair was never
    in stock.
    """
    monthly = _aggregate_units_and_stockout_days(
        read_sales(spark, data_dir), read_stock(spark, data_dir)
    )
    month_start = F.col("start")
    month_end = F.last_day("start")
    out_days = F.sum(F.least("out_days", F.dayofmonth(month_end)))
    daily_rate = F.try_divide(clip(F.col("units"), lower=0.0), "stocked_days")
    return (
        monthly.withColumn(
            "start", first_of_month(F.col("sale_year"), F.col("sale_month"))
        )
        .filter(month_start.isNotNull())
        .groupBy(*SHOP_ITEM_KEY)
        .agg(
            F.sum("units").alias("units"),
            out_days.alias("out_days"),
            (F.date_diff(F.max(month_end), F.min(month_start)) + 1 - out_days).alias(
                "stocked_days"
            ),
        )
        .filter(F.col("out_days") > 0)
        .withColumn("lost_units", daily_rate * F.col("out_days"))
    )


def _join_categories(per_item: DataFrame, catalog: DataFrame) -> DataFrame:
    """Left-join items to the catalog, returning one row per item and distinct category."""
    unknown_id = UNKNOWN_CATEGORY["item_category_id"]
    item_categories = normalize_catalog_keys(catalog).select(
        "item_id", "item_category_id"
    )
    joined = per_item.join(
        item_categories.fillna(unknown_id).distinct(), "item_id", "left"
    )
    return joined.fillna(unknown_id, subset=["item_category_id"])


def _aggregate_units_and_stockout_days(sales: DataFrame, stock: DataFrame) -> DataFrame:
    """Aggregate units and whole stock-out days for each shop, item and month in either table.

    A union followed by a single aggregation replaces a full outer join and prevents duplicate
    stock rows from fanning out the sales.
    """
    unit_sales = sales.select(*STOCK_KEY, UNITS).dropna(subset=STOCK_KEY)
    whole_days = F.floor(clip(F.max(STOCK_DAYS), 0, _MAX_DAYS_IN_MONTH)).cast("int")
    return (
        unit_sales.unionByName(parse_stock_days(stock), allowMissingColumns=True)
        .groupBy(*STOCK_KEY)
        .agg(
            total(UNITS).alias("units"),
            F.coalesce(whole_days, F.lit(0)).alias("out_days"),
        )
    )
