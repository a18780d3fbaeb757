"""Forecast monthly units per shop and item using only data available before the month starts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions.numeric import clip
from shelfcast.models.settings import QUICK, ModelSpec, TreeSettings
from shelfcast.models.trees import TreeModel
from shelfcast.operators.errors import compute_error_metrics, with_residual
from shelfcast.operators.lookups import Lookup
from shelfcast.operators.monthly import (
    build_demand_panel,
    forecast_recursive_mean,
    month_lag_name,
    month_mean_name,
    with_recent_units,
)
from shelfcast.operators.requests import (
    FORECAST_BOUNDS,
    MONTHLY_PREDICTORS,
    REQUEST_KEY,
    clip_forecast,
    with_history_features,
    build_item_lookup,
    with_item_attributes,
)
from shelfcast.operators.splits import last_period
from shelfcast.plans.forecasting.delivery import SUBMISSION, deliver_forecast
from shelfcast.runtime import (
    freeing_shuffles,
    in_scratch,
    map_concurrently,
    resolve_output_dir,
    resolve_output_path,
    run_concurrently,
    sized_for_sorting,
    create_local_df,
)
from shelfcast.schemas import SHOP_ITEM_KEY, PERIOD
from shelfcast.sources.csv_tables import write_submission
from shelfcast.sources.tables import read_catalog, read_requests, read_sales

MONTHLY_MODEL = ModelSpec("units", MONTHLY_PREDICTORS, ids=REQUEST_KEY)

_HISTORY_ONLY_MODEL = MONTHLY_MODEL.without("brand_id", "item_category_id")
_ROLLING_WINDOW_MONTHS = 3


def materialize_panel(sales: DataFrame) -> DataFrame:
    """Materialize the demand panel in scratch storage, scaling parallelism to the sales count."""
    with sized_for_sorting(sales.sparkSession, sales.count()):
        return in_scratch(build_demand_panel(sales))


def build_training_panel(sales: DataFrame, item_lookup: Lookup) -> DataFrame:
    """Build the shop-item-month panel with all of the monthly model's features.

    Training scans the panel several times, so the join is materialized if it requires a shuffle.
    """
    panel = with_item_attributes(materialize_panel(sales), item_lookup, REQUEST_KEY)
    if item_lookup.is_small:
        return panel
    with sized_for_sorting(sales.sparkSession, sales.count()), freeing_shuffles(
        sales.sparkSession
    ):
        return in_scratch(panel)


def forecast_next_month(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: TreeSettings = QUICK,
    bounds: tuple[float, float] = FORECAST_BOUNDS,
    single_file: bool = False,
) -> DataFrame:
    """Train on the monthly history of all shop-item pairs and forecast monthly units per request.

    Writes `forecast` and `submission`.
    """
    sales = read_sales(spark, data_dir)
    requests = read_requests(spark, data_dir)
    item_lookup = build_item_lookup(read_catalog(spark, data_dir))
    model, features = run_concurrently(
        spark,
        lambda: TreeModel.fit(
            build_training_panel(sales, item_lookup), MONTHLY_MODEL, settings
        ),
        lambda: with_history_features(requests, sales, item_lookup),
    )
    forecast_col = clip_forecast(F.col("predicted"), bounds)
    forecasts = model.predict(features).select(
        "request_id", *SHOP_ITEM_KEY, month_mean_name(3), forecast_col
    )
    return deliver_forecast(
        forecasts, requests, resolve_output_dir(spark, output_dir), single_file
    )


def rolling_month_backtest(
    spark: SparkSession,
    data_dir: str,
    n_months: int = 3,
    settings: TreeSettings = QUICK,
    bounds: tuple[float, float] = FORECAST_BOUNDS,
) -> DataFrame:
    """Run an expanding-window backtest over the last `n_months` against two baselines.

    `baseline` predicts the mean training label, and `naive` repeats the previous month.
    """
    panel = materialize_panel(read_sales(spark, data_dir))
    period = F.col(PERIOD)
    [(min_period, max_period)] = panel.agg(F.min(period), F.max(period)).collect()

    def backtest_month(month: int) -> tuple:
        model = TreeModel.fit(
            panel.filter(period < month), _HISTORY_ONLY_MODEL, settings
        )
        predictions = model.predict(panel.filter(period == month))
        clipped = predictions.withColumn("predicted", clip(F.col("predicted"), *bounds))
        baselines = {
            "baseline": clip(F.lit(model.mean_label), *bounds),
            "naive": clip(F.col(month_lag_name(1)), *bounds),
        }
        [metrics] = compute_error_metrics(
            with_residual(clipped, "units"), rivals=baselines
        ).collect()
        return (
            month,
            model.n_rows,
            metrics.n,
            metrics.rmse,
            metrics.mae,
            metrics.baseline_rmse,
            metrics.naive_rmse,
        )

    # The panel has no gaps, so every month after the first has both training and test rows.
    months = (
        []
        if max_period is None
        else range(max(min_period, max_period - n_months) + 1, max_period + 1)
    )
    return create_local_df(
        spark,
        map_concurrently(spark, backtest_month, months),
        "date_block_num int, n_train bigint, n_test bigint, rmse double, mae double, "
        "baseline_rmse double, naive_rmse double",
    )


def write_naive_submission(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    bounds: tuple[float, float] = FORECAST_BOUNDS,
    single_file: bool = False,
) -> DataFrame:
    """Write a naive baseline `submission` that repeats the previous month's units."""
    lagged = with_recent_units(
        read_requests(spark, data_dir), read_sales(spark, data_dir), 1
    )
    forecasts = lagged.select(
        "request_id", clip_forecast(F.col(month_lag_name(1)), bounds)
    )
    return write_submission(
        forecasts, resolve_output_path(spark, output_dir, SUBMISSION), single_file
    )


def recursive_quarter_forecast(
    spark: SparkSession,
    data_dir: str,
    horizons: int = 3,
    bounds: tuple[float, float] = FORECAST_BOUNDS,
) -> DataFrame:
    """Forecast requested pairs past the last sales month using a recursive three-month mean."""
    sales = read_sales(spark, data_dir)
    next_period = F.lit(last_period(sales)).cast("int") + 1
    requests = (
        read_requests(spark, data_dir)
        .withColumn(PERIOD, next_period)
        .dropna(subset=PERIOD)
    )
    lagged = with_recent_units(requests, sales, _ROLLING_WINDOW_MONTHS)
    return forecast_recursive_mean(lagged, _ROLLING_WINDOW_MONTHS, horizons, bounds)
