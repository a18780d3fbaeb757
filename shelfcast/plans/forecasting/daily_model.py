"""Daily model jobs: a sale-level backtest and a forecast using default feature values."""

from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.models.settings import QUICK, ModelSpec, TreeSettings
from shelfcast.models.trees import TreeModel
from shelfcast.operators.errors import compute_error_metrics
from shelfcast.operators.features import with_month_and_year
from shelfcast.operators.requests import (
    DEFAULT_PREDICTORS,
    FORECAST_BOUNDS,
    REQUEST_KEY,
    clip_forecast,
    with_default_features,
)
from shelfcast.operators.splits import TEST_PERIOD
from shelfcast.plans.forecasting.delivery import deliver_forecast
from shelfcast.plans.training.inputs import (
    DAILY_MODEL_WITH_STATISTICS,
    ROW_ORDER,
    for_history_of,
    labelled_features,
    with_statistics_of,
)
from shelfcast.runtime import in_scratch, resolve_output_dir, resolve_output_path
from shelfcast.schemas import SHOP_ITEM_KEY, PERIOD, UNITS
from shelfcast.sources.stages import write_stage
from shelfcast.sources.tables import read_requests, require_columns

BACKTEST_STAGE = "backtest"
REQUEST_MODEL = ModelSpec(UNITS, (*REQUEST_KEY, *DEFAULT_PREDICTORS), ROW_ORDER)

_BACKTEST_MODEL = DAILY_MODEL_WITH_STATISTICS.plus("sale_year")


def backtest_last_month(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    test_period: int = TEST_PERIOD,
    settings: TreeSettings = QUICK,
) -> DataFrame:
    """Train on all months before the test month, score its sales and write them to `backtest`.

    Every row includes the month's RMSE and MAE, and the RMSE of a baseline that predicts the mean.
    """
    features = with_month_and_year(labelled_features(spark, data_dir, test_period))
    train = features.filter(F.col(PERIOD) < test_period)
    test = features.filter(F.col(PERIOD) == test_period)
    joined_train, test = with_statistics_of(train, train, test)
    model = TreeModel.fit(
        joined_train, for_history_of(features, _BACKTEST_MODEL), settings, train
    )
    scored = in_scratch(
        model.score(test).select(
            "row_pos", *SHOP_ITEM_KEY, "actual", "predicted", "residual"
        )
    )
    [metrics] = compute_error_metrics(
        scored, rivals={"baseline": model.mean_label}
    ).collect()
    metric_cols = [
        F.lit(metrics[name]).cast("double").alias(name)
        for name in ("rmse", "mae", "baseline_rmse")
    ]
    path = resolve_output_path(spark, output_dir, BACKTEST_STAGE)
    return write_stage(scored.select("*", *metric_cols).drop("residual"), path)


def forecast_with_defaults(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    requests_dir: str | None = None,
    settings: TreeSettings = QUICK,
    bounds: tuple[float, float] = FORECAST_BOUNDS,
    single_file: bool = False,
) -> DataFrame:
    """Train on the full feature table and forecast each request using default feature values.

    The prediction is for one day of sales; use `forecast_next_month` for a monthly total. Requests
    are read from `requests_dir`, which defaults to `data_dir`. Writes `forecast` and `submission`.
    """
    requests = with_default_features(read_requests(spark, requests_dir or data_dir))
    require_columns(requests, REQUEST_MODEL.predictors, "the requests")
    with ExitStack() as stack:
        features = labelled_features(spark, data_dir, until=stack)
        model = TreeModel.fit(features, REQUEST_MODEL, settings)
    forecast_col = clip_forecast(F.col("predicted"), bounds)
    forecasts = model.predict(requests).select("request_id", *REQUEST_KEY, forecast_col)
    return deliver_forecast(
        forecasts, requests, resolve_output_dir(spark, output_dir), single_file
    )
