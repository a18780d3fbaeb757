"""Monthly forecasts with prediction intervals."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions.numeric import clip
from shelfcast.models.intervals import ErrorMargins
from shelfcast.models.settings import QUICK, TreeSettings
from shelfcast.models.trees import TreeModel
from shelfcast.operators.requests import (
    FORECAST_BOUNDS,
    clip_forecast,
    with_history_features,
    build_item_lookup,
)
from shelfcast.operators.splits import last_period
from shelfcast.plans.forecasting.delivery import deliver_forecast
from shelfcast.plans.forecasting.monthly_model import (
    MONTHLY_MODEL,
    build_training_panel,
)
from shelfcast.runtime import resolve_output_dir, run_concurrently
from shelfcast.schemas import SHOP_ITEM_KEY, PERIOD
from shelfcast.sources.tables import read_catalog, read_requests, read_sales


def forecast_with_ranges(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    coverage: float = 0.8,
    settings: TreeSettings = QUICK,
    bounds: tuple[float, float] = FORECAST_BOUNDS,
) -> DataFrame:
    """Forecast each request's monthly units with a prediction interval for sizing safety stock.

    The point forecast matches `forecast_next_month`. A second model is trained with the last
    month held out, and its residuals on that month calibrate `low` and `high` to cover roughly the
    `coverage` fraction of actuals. All three values are clipped to `bounds`. Writes `forecast`
    and `submission`.
    """
    sales = read_sales(spark, data_dir)
    requests = read_requests(spark, data_dir)
    item_lookup = build_item_lookup(read_catalog(spark, data_dir))

    def fit_and_calibrate() -> tuple[TreeModel, ErrorMargins]:
        panel = build_training_panel(sales, item_lookup)
        is_holdout = F.col(PERIOD) == F.lit(last_period(panel))
        filters = F.lit(True), ~is_holdout
        full_model, calibration_model = TreeModel.fit_subsets(
            panel, MONTHLY_MODEL, settings, *filters
        )
        return full_model, ErrorMargins.fit(
            calibration_model.score(panel.filter(is_holdout)), coverage
        )

    (model, margins), features = run_concurrently(
        spark,
        fit_and_calibrate,
        lambda: with_history_features(requests, sales, item_lookup),
    )
    # Units are integers, so round: an endpoint just past an integer would exclude that value.
    low = clip(F.round("low"), upper=F.col("predicted"))
    high = clip(F.round("high"), lower=F.col("predicted"))
    interval_cols = clip(low, *bounds).alias("low"), clip(high, *bounds).alias("high")
    forecast_col = clip_forecast(F.col("predicted"), bounds)
    forecasts = margins.apply(model.predict(features)).select(
        "request_id", *SHOP_ITEM_KEY, forecast_col, *interval_cols
    )
    return deliver_forecast(forecasts, requests, resolve_output_dir(spark, output_dir))
