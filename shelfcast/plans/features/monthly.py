"""Features aggregated by calendar month."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators.monthly import build_demand_panel, with_month_lags
from shelfcast.operators.requests import with_history_features, build_item_lookup
from shelfcast.operators.totals import sum_units_by
from shelfcast.schemas import PERIOD
from shelfcast.sources.tables import read_catalog, read_requests, read_sales


def monthly_lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly units per item, with one- and two-month lags and a three-month mean."""
    return with_month_lags(
        sum_units_by(read_sales(spark, data_dir), ["item_id", PERIOD]), ["item_id"]
    )


def monthly_demand_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the monthly model's shop-item-month training panel, including months with no sales."""
    return build_demand_panel(read_sales(spark, data_dir))


def request_history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each request with its shop-item pair's recent monthly units, brand and category."""
    item_lookup = build_item_lookup(read_catalog(spark, data_dir))
    return with_history_features(
        read_requests(spark, data_dir), read_sales(spark, data_dir), item_lookup
    )
