"""Evaluation and error analysis of group-mean sales baselines.

The error reports predict the test month from each item's mean over earlier months. They use the
same operators as the analysis of a trained model, providing a baseline for its errors.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.models.means import compare_group_means, score_by_group_mean
from shelfcast.operators.errors import (
    compute_error_distribution,
    compute_error_metrics,
    compute_error_profile,
    compute_errors_by_group,
)
from shelfcast.operators.splits import TEST_PERIOD
from shelfcast.runtime import checkpoint_df
from shelfcast.schemas import PERIOD, TIME_ORDER, UNITS
from shelfcast.sources.tables import read_sales


def compare_simple_predictors(
    spark: SparkSession, data_dir: str, n_folds: int = 3
) -> DataFrame:
    """Cross-validate the shop, brand and item mean baselines in time order, and flag the best."""
    return compare_group_means(read_sales(spark, data_dir), TIME_ORDER, n_folds=n_folds)


def regression_metrics(
    spark: SparkSession, data_dir: str, test_period: int = TEST_PERIOD
) -> DataFrame:
    """Compute the test month's RMSE, MAE and bias for all, promotional and regular sales."""
    segments = F.array(
        F.lit("all"), F.when(F.col("promo") == 1, "promo").otherwise("regular")
    )
    scored_df = _score_test_month(spark, data_dir, test_period).withColumn(
        "segment", F.explode(segments)
    )
    return compute_error_metrics(scored_df, by=["segment"]).select(
        "segment", "n", "rmse", "mae", "mean_error"
    )


def error_by_shop_and_brand(
    spark: SparkSession, data_dir: str, test_period: int = TEST_PERIOD
) -> DataFrame:
    """Compute the mean signed error per shop and per brand; positive means under-forecasting."""
    errors = compute_errors_by_group(_score_test_month(spark, data_dir, test_period))
    return errors.select("group_kind", "group_id", "n", "mean_error")


def residual_distribution(
    spark: SparkSession, data_dir: str, test_period: int = TEST_PERIOD
) -> DataFrame:
    """Compute the histogram and density estimate of the test month's residuals."""
    residuals = _score_test_month(spark, data_dir, test_period).select("residual")
    return compute_error_distribution(checkpoint_df(residuals))


def residual_profile(
    spark: SparkSession, data_dir: str, test_period: int = TEST_PERIOD
) -> DataFrame:
    """Summarize the test month's residuals, binned by predicted and by actual units."""
    scored_df = _score_test_month(spark, data_dir, test_period).select(
        "actual", "predicted", "residual"
    )
    return compute_error_profile(checkpoint_df(scored_df))


def _score_test_month(
    spark: SparkSession, data_dir: str, test_period: int
) -> DataFrame:
    sales = read_sales(spark, data_dir).filter(F.isnotnull(UNITS))
    period = F.col(PERIOD)
    train_df = sales.filter(period < test_period)
    test_df = sales.filter(period == test_period)
    return score_by_group_mean(train_df, test_df, "item_id")
