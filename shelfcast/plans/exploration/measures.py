"""Distributions of units, prices, discounts and promotions in the raw sales."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators.correlation import correlation_matrix
from shelfcast.operators.distributions import (
    DENSITY_POINTS,
    HISTOGRAM_BINS,
    estimate_density,
    compute_histogram,
)
from shelfcast.operators.profiling import describe_numeric, numeric_columns
from shelfcast.operators.quantiles import compute_box_stats
from shelfcast.operators.sketches import approximate_quartiles
from shelfcast.plans.reports.sales import (
    promo_sales_by_date,
    sales_by_brand,
    sales_by_date,
)
from shelfcast.runtime import resolve_output_dir
from shelfcast.schemas import MEASURES, PERIOD, UNITS
from shelfcast.sources.stages import write_reports
from shelfcast.sources.tables import read_sales


def first_look_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Summarize every numeric sales column, and write the summary and the basic sales reports."""
    sales = read_sales(spark, data_dir).drop("row_id")
    reports = write_reports(
        spark,
        resolve_output_dir(spark, output_dir),
        sales_summary=lambda: describe_numeric(sales, numeric_columns(sales)),
        sales_by_date=lambda: sales_by_date(spark, data_dir),
        sales_by_brand=lambda: sales_by_brand(spark, data_dir),
        promo_sales_by_date=lambda: promo_sales_by_date(spark, data_dir),
        price_units_correlation=lambda: price_units_correlation(spark, data_dir),
    )
    return reports["sales_summary"]


def price_units_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation matrix of price, units and discount amount."""
    return correlation_matrix(
        read_sales(spark, data_dir), ["item_price", UNITS, "discamount"]
    )


def measure_histograms(
    spark: SparkSession, data_dir: str, bins: int = HISTOGRAM_BINS
) -> DataFrame:
    """Compute a histogram of each sales measure, including outliers."""
    return compute_histogram(read_sales(spark, data_dir), MEASURES, bins)


def measure_density_curves(
    spark: SparkSession, data_dir: str, points: int = DENSITY_POINTS
) -> DataFrame:
    """Estimate a density curve for each sales measure to show its skewness."""
    return estimate_density(read_sales(spark, data_dir), MEASURES, points)


def measure_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics and the outlier count for each sales measure."""
    return compute_box_stats(read_sales(spark, data_dir), MEASURES)


def units_box_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics of units per sale by calendar month to show seasonality."""
    return compute_box_stats(
        read_sales(spark, data_dir), [UNITS], by=["sale_month"]
    ).drop("column_name")


def approx_monthly_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles of each sales measure per period, for low-cost drift monitoring."""
    return approximate_quartiles(read_sales(spark, data_dir), MEASURES, by=[PERIOD])
