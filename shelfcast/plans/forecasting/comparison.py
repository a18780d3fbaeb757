"""Compare forecasting methods on a holdout month."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions.numeric import clip
from shelfcast.models.settings import QUICK, TreeSettings
from shelfcast.models.trees import TreeModel
from shelfcast.operators.errors import compute_error_metrics, with_residual
from shelfcast.operators.monthly import month_lag_name, month_mean_name
from shelfcast.operators.requests import (
    FORECAST_BOUNDS,
    build_item_lookup,
    with_defaults,
)
from shelfcast.operators.reshape import stack_tables
from shelfcast.operators.splits import TEST_PERIOD
from shelfcast.plans.forecasting.daily_model import REQUEST_MODEL
from shelfcast.plans.forecasting.monthly_model import (
    MONTHLY_MODEL,
    build_training_panel,
)
from shelfcast.plans.training.inputs import labelled_features
from shelfcast.runtime import run_concurrently
from shelfcast.schemas import PERIOD
from shelfcast.sources.tables import read_catalog, read_sales


def compare_forecast_methods(
    spark: SparkSession,
    data_dir: str,
    test_period: int = TEST_PERIOD,
    settings: TreeSettings = QUICK,
    bounds: tuple[float, float] = FORECAST_BOUNDS,
) -> DataFrame:
    """Backtest the four forecasting methods on one month and return error metrics for each.

    Covers every shop-item pair with a sale by the end of that month, even if it sold nothing in
    the month. Models are fitted on earlier months only. Forecasts are clipped; actuals are not.
    """
    is_train = F.col(PERIOD) < test_period
    item_lookup = build_item_lookup(read_catalog(spark, data_dir))
    # Build features before fitting: the build cleans up session shuffle files that a fit needs.
    panel, features = run_concurrently(
        spark,
        lambda: build_training_panel(read_sales(spark, data_dir), item_lookup),
        lambda: labelled_features(spark, data_dir, test_period),
    )
    monthly_model, daily_model = run_concurrently(
        spark,
        lambda: TreeModel.fit(panel.filter(is_train), MONTHLY_MODEL, settings),
        lambda: TreeModel.fit(features.filter(is_train), REQUEST_MODEL, settings),
    )
    test = panel.filter(F.col(PERIOD) == test_period)
    predictions = {
        "monthly_model": monthly_model.predict(test),
        "daily_model_with_defaults": daily_model.predict(with_defaults(test)),
        "previous_month": test.withColumn("predicted", F.col(month_lag_name(1))),
        "three_month_mean": test.withColumn("predicted", F.col(month_mean_name(3))),
    }
    clipped = clip(F.col("predicted"), *bounds).alias("predicted")
    forecasts = {
        method: df.select("units", clipped) for method, df in predictions.items()
    }
    metrics = compute_error_metrics(
        with_residual(stack_tables("method", forecasts), "units"), ["method"]
    )
    return metrics.select("method", "n", "rmse", "mae", "mean_error")
