"""Feature ablation: measure a feature group's contribution by retraining without it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.models.importance import predictor_importance
from shelfcast.models.settings import QUICK, ModelSpec, TreeSettings
from shelfcast.models.validation import ablate
from shelfcast.operators.encoding import encode_labels
from shelfcast.operators.features import HistorySpec, SalesInTime, history_columns
from shelfcast.operators.splits import filter_split, training_size
from shelfcast.operators.totals import STATISTICS
from shelfcast.plans.cleaning.clean_table import clean_stage
from shelfcast.plans.training.inputs import (
    DAILY_MODEL_WITH_STATISTICS,
    ROW_ORDER,
    for_history_of,
    labelled_features,
    with_statistics_of,
)
from shelfcast.runtime import (
    in_scratch,
    resolve_output_path,
    sized_for_sorting,
    create_local_df,
)
from shelfcast.schemas import CLEAN_SALES, STOCK_DAYS, UNITS
from shelfcast.sources.stages import write_stage

FEATURE_GROUPS = {
    "all": (),
    "no_statistics": STATISTICS,
    "no_history": HistorySpec().names,
    "no_promotion": ("promo", "spec_promo", "size_disc", "discamount"),
}

_STOCK_VARIANTS = {"with_stock": (), "without_stock": (STOCK_DAYS,)}
_ENCODED = ("shop_id", "item_id", "brand_id", "item_category_id", "item_category")
_CLEAN_MODEL = ModelSpec(
    UNITS,
    tuple(name for name in CLEAN_SALES.names if name not in ("row_id", UNITS)),
    ROW_ORDER,
)


def stock_feature_ablation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: TreeSettings = QUICK,
) -> DataFrame:
    """Compare RMSE on the last 20% of cleaned sales with and without the stock-out days feature.

    Writes the full model's feature importance to `stock_model_importance`, most used first.
    """
    sales = SalesInTime.of(clean_stage(spark, data_dir).filter(F.isnotnull(UNITS)))
    numbered = sales.ordered().with_position("row_pos").rows
    encoded = (
        encode_labels(numbered, {name: name for name in _ENCODED}, spread_by=ROW_ORDER)
        .withColumn("sale_date", F.unix_date("sale_date"))
        .fillna({STOCK_DAYS: 0.0})
    )
    with sized_for_sorting(spark, sales.n_rows):
        df = in_scratch(encoded)
    is_train = F.col("row_pos") < training_size(sales.n_rows)
    train = df.filter(is_train)
    test = df.filter(~is_train)
    variants = ablate(train, test, _CLEAN_MODEL, _STOCK_VARIANTS, settings)

    importance = predictor_importance(spark, variants[0].model)
    write_stage(
        importance, resolve_output_path(spark, output_dir, "stock_model_importance")
    )
    return create_local_df(
        spark,
        [
            (
                name,
                model.n_rows,
                test_metrics.n,
                test_metrics.rmse,
                test_metrics.baseline_rmse,
            )
            for name, model, test_metrics in variants
        ],
        "variant string, n_train bigint, n_test bigint, rmse double, baseline_rmse double",
    )


def feature_group_ablation(
    spark: SparkSession, data_dir: str, settings: TreeSettings = QUICK
) -> DataFrame:
    """Measure the change in validation RMSE without statistics, history or promotion features."""
    df = labelled_features(spark, data_dir)
    train = filter_split(df, "train")
    val = filter_split(df, "val")
    train, val = with_statistics_of(train, train, val)
    spec = for_history_of(df, DAILY_MODEL_WITH_STATISTICS)
    groups = FEATURE_GROUPS | {"no_history": history_columns(df.columns)}
    variants = ablate(train, val, spec, groups, settings)
    full_model_rmse = variants[0].metrics.rmse
    return create_local_df(
        spark,
        [
            (
                name,
                len(model.spec.predictors),
                model.n_rows,
                val_metrics.n,
                val_metrics.rmse,
                val_metrics.rmse - full_model_rmse if val_metrics.n else None,
                val_metrics.baseline_rmse,
            )
            for name, model, val_metrics in variants
        ],
        "variant string, n_features int, n_train bigint, n_val bigint, val_rmse double, "
        "rmse_change double, baseline_rmse double",
    )
