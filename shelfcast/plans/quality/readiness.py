"""Forecast readiness checks: sales history coverage and data drift."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.operators.drift import compute_distribution_drift
from shelfcast.operators.requests import classify_request_history
from shelfcast.operators.splits import TEST_PERIOD
from shelfcast.schemas import MEASURES, PERIOD
from shelfcast.sources.tables import read_requests, read_sales


def request_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each request by the sales history available for its shop and item.

    Only 'active' requests have recent sales. Forecasts for the others ('dormant', 'new_pair',
    'new_item', 'new_shop' and 'incomplete') rely only on ids and catalog attributes.
    """
    return classify_request_history(
        read_requests(spark, data_dir), read_sales(spark, data_dir)
    )


def measure_drift(
    spark: SparkSession,
    data_dir: str,
    test_period: int = TEST_PERIOD,
    columns: Sequence[str] = MEASURES,
) -> DataFrame:
    """Compute each sales measure's distribution drift from the training months to the test month.

    A large `distance` explains a backtest that scores worse than cross-validation, and indicates
    that a saved model should be retrained.
    """
    sales = read_sales(spark, data_dir).filter(F.col(PERIOD) <= test_period)
    return compute_distribution_drift(
        sales, columns, is_recent=F.col(PERIOD) == test_period
    )
