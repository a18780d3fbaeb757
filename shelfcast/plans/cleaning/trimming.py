"""Outlier removal for the sales data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.operators.outliers import (
    build_fence_report,
    fit_approximate_fence,
    fit_fences,
    within_fences,
    remove_outliers,
)
from shelfcast.operators.quantiles import IQR_MULTIPLIER
from shelfcast.runtime import resolve_output_path
from shelfcast.schemas import NUMBERED_SALE
from shelfcast.sources.stages import write_stage
from shelfcast.sources.tables import read_sales


def trimmed_sales(
    spark: SparkSession, data_dir: str, iqr_multiplier: float = IQR_MULTIPLIER
) -> DataFrame:
    """Remove sales outliers by price, then by discount, then by promotion length."""
    return remove_outliers(read_sales(spark, data_dir), reach=iqr_multiplier).select(
        *NUMBERED_SALE.names
    )


def outlier_chain_bounds(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Trim price, discount and promotion length in turn, and report each fence and its row counts.

    Sales that pass all three filters are written to `trimmed_sales`.
    """
    sales = read_sales(spark, data_dir)
    fences = fit_fences(sales)
    write_stage(
        sales.filter(within_fences(fences)),
        resolve_output_path(spark, output_dir, "trimmed_sales"),
    )
    return build_fence_report(sales, fences)


def approx_outlier_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove price outliers using approximate quartiles, and include the quartiles as columns."""
    sales = read_sales(spark, data_dir)
    fence = fit_approximate_fence(sales, "item_price")
    return sales.filter(fence.admits()).select(
        "row_id",
        "item_price",
        F.lit(fence.q1).cast("double").alias("q1"),
        F.lit(fence.q3).cast("double").alias("q3"),
    )
