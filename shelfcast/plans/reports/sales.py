"""Sales reports. Totals are net of returns, include duplicate rows and exclude null keys."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.operators.reshape import SHOP_AND_BRAND
from shelfcast.operators.sketches import approximate_distinct
from shelfcast.operators.totals import brand_statistics, shop_statistics, sum_units_by
from shelfcast.schemas import PERIOD
from shelfcast.sources.tables import read_sales


def sales_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return chain-wide units sold per day."""
    return sum_units_by(read_sales(spark, data_dir), ["sale_date"])


def promo_sales_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return units sold on promotion per day, omitting days with no promotional sales."""
    return sum_units_by(
        read_sales(spark, data_dir).filter(F.col("promo") == 1), ["sale_date"]
    )


def sales_by_brand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return units sold per brand over the full history."""
    return sum_units_by(read_sales(spark, data_dir), ["brand_id"])


def monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return chain-wide units sold per booking month."""
    return sum_units_by(read_sales(spark, data_dir), [PERIOD])


def brand_monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return units sold per brand and booking month."""
    return sum_units_by(read_sales(spark, data_dir), ["brand_id", PERIOD])


def shop_monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return units sold per shop and booking month."""
    return sum_units_by(read_sales(spark, data_dir), ["shop_id", PERIOD])


def shop_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return assortment size and units sold per shop."""
    return shop_statistics(read_sales(spark, data_dir))


def brand_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return assortment size, units sold, mean price and mean discount per brand."""
    return brand_statistics(read_sales(spark, data_dir))


def approx_assortment_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate distinct item count per shop and per brand."""
    sales = read_sales(spark, data_dir)
    return approximate_distinct(sales, "item_id", SHOP_AND_BRAND, "approx_items")
