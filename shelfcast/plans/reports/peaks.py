"""Spikes in daily sales and the contribution of promotions to them."""

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfcast.functions.numeric import total
from shelfcast.operators.quantiles import IQR_MULTIPLIER
from shelfcast.operators.reshape import SHOP_AND_BRAND, stack_groups
from shelfcast.schemas import UNITS
from shelfcast.sources.tables import read_sales

_PROMOTIONS = {"promo_units": "promo", "special_units": "spec_promo"}


def sales_peaks(
    spark: SparkSession,
    data_dir: str,
    history_days: int = 28,
    iqr_multiplier: float = IQR_MULTIPLIER,
) -> DataFrame:
    """Find runs of consecutive days with unusually high sales for the chain, a shop or a brand.

    A day is a peak if its units exceed the upper IQR fence of the group's previous `history_days`
    days with sales. `usual_units` sums the medians of those windows, and `top_date` is the run's
    highest-selling day, the earliest on ties. Sales are pre-aggregated to one row per group and day.
    """
    if history_days < 1:
        raise ValueError(f"A history needs at least one day, not {history_days}")
    sales = read_sales(spark, data_dir).dropna(subset=["sale_date", UNITS])
    groups = {"all": "chain_id", **SHOP_AND_BRAND}
    value_cols = ["sale_date", UNITS, *_PROMOTIONS.values()]
    promo_totals = (
        total(F.when(F.col(flag) == 1, F.col(UNITS))).alias(name)
        for name, flag in _PROMOTIONS.items()
    )
    daily = (
        stack_groups(sales.withColumn("chain_id", F.lit(0)), groups, value_cols)
        .groupBy("group_kind", "group_id", "sale_date")
        .agg(F.sum(UNITS).alias("units"), *promo_totals)
    )

    def quantile(probability: float) -> Column:
        index = probability * (history_days - 1)
        low = F.col("history")[math.floor(index)]
        high = F.col("history")[math.ceil(index)]
        return low + (index % 1) * (high - low)

    window = Window.partitionBy("group_kind", "group_id").orderBy("sale_date")
    history = F.sort_array(
        F.collect_list("units").over(window.rowsBetween(-history_days, -1))
    )
    upper_fence = quantile(0.75) + iqr_multiplier * (quantile(0.75) - quantile(0.25))
    return (
        daily.withColumn("history", history)
        .filter(F.when(F.size("history") == history_days, F.col("units") > upper_fence))
        # Gaps and islands: date minus row number is constant across consecutive peak days.
        .withColumn("run", F.unix_date("sale_date") - F.row_number().over(window))
        .groupBy("group_kind", "group_id", "run")
        .agg(
            F.min("sale_date").alias("first_date"),
            F.max("sale_date").alias("last_date"),
            F.min_by("sale_date", F.struct(-F.col("units"), "sale_date")).alias(
                "top_date"
            ),
            F.sum("units").alias("units"),
            F.sum(quantile(0.5)).alias("usual_units"),
            *(F.sum(name).alias(name) for name in _PROMOTIONS),
        )
        .drop("run")
    )
