"""Netting of returns against earlier sales."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions.numeric import clip
from shelfcast.operators.ordered import OrderedRows
from shelfcast.operators.quality import any_null
from shelfcast.runtime import in_scratch, resolve_output_dir, run_concurrently
from shelfcast.schemas import SHOP_ITEM_KEY, SALE_KEY, SHOP_SALES, TIME_ORDER, UNITS
from shelfcast.sources import folders
from shelfcast.sources.stages import write_stage
from shelfcast.sources.tables import read_sales, table_path


def with_net_units(sales: DataFrame) -> DataFrame:
    """Add `net_units` (units sold less returns) and `unmatched_units` (returns with no sale).

    Returns are matched to sales of the same shop and item in LIFO order. In terms of the running
    total, a sale is reduced by the largest later drop below its total, and a return is unmatched
    by the amount it pushes the total to a new minimum below zero. Rows with a null shop, item or
    date are excluded from matching.
    """
    units = F.col(UNITS)
    has_null_key = any_null(SALE_KEY)
    ordered = OrderedRows.of(
        sales.filter(~has_null_key), TIME_ORDER, keys=SHOP_ITEM_KEY
    )
    running_totals = ordered.with_running_lows(
        UNITS, "_total", "_low_before", "_low_ahead"
    )
    max_future_drop = F.col("_total") - F.col("_low_ahead")
    deficit = F.least("_low_before", F.lit(0.0)) - F.col("_total")
    sold = clip(units, lower=0.0)
    returned = clip(0.0 - units, lower=0.0)
    netted_df = running_totals.select(
        *sales.columns,
        clip(sold - max_future_drop, lower=0.0).alias("net_units"),
        F.when(units.isNotNull(), F.least(clip(deficit, 0.0), returned)).alias(
            "unmatched_units"
        ),
    )
    return netted_df.union(sales.filter(has_null_key).select("*", sold, returned))


def net_returns(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Net each return against the most recent prior sales of the same shop and item.

    Writes a `shop_sales.parquet` with net units and no return rows to `net_sales`, which other
    jobs can use as input. Returns that are not fully matched are written to
    `unmatched_returns`.
    """
    output_root = resolve_output_dir(spark, output_dir)
    netted_df = in_scratch(with_net_units(read_sales(spark, data_dir)))
    net_sales = netted_df.filter(F.isnull(UNITS) | (F.col(UNITS) >= 0)).withColumn(
        UNITS, F.col("net_units")
    )
    unmatched_df = netted_df.filter(F.col("unmatched_units") > 0).drop("net_units")
    sales_path = table_path(folders.join(output_root, "net_sales"), "shop_sales")
    run_concurrently(
        spark,
        lambda: write_stage(net_sales.select(*SHOP_SALES.names), sales_path),
        lambda: write_stage(
            unmatched_df, folders.join(output_root, "unmatched_returns")
        ),
    )
    return netted_df.select(
        "row_id", *SHOP_ITEM_KEY, UNITS, "net_units", "unmatched_units"
    )
