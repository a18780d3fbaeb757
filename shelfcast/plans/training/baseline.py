"""Baseline daily model: error analysis, stability, learning curve and feature importance."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.models.early_stopping import fit_until_stalled
from shelfcast.models.effects import partial_dependence, typical_values
from shelfcast.models.importance import predictor_importance
from shelfcast.models.settings import QUICK, TreeSettings
from shelfcast.models.trees import TreeModel
from shelfcast.models.validation import index_of_lowest, stability_by_fold
from shelfcast.operators.errors import (
    error_histogram,
    compute_error_metrics,
    compute_error_profile,
    compute_errors_by_group,
)
from shelfcast.operators.reshape import SHOP_AND_BRAND
from shelfcast.operators.splits import ExpandingFolds, filter_split
from shelfcast.plans.training.inputs import (
    DAILY_MODEL_WITH_STATISTICS,
    ROW_ORDER,
    for_history_of,
    labelled_features,
    with_own_statistics,
    with_statistics_of,
)
from shelfcast.runtime import (
    resolve_output_path,
    run_concurrently,
    create_local_df,
    repartition_by_hash,
)
from shelfcast.schemas import STOCK_DAYS
from shelfcast.sources import folders
from shelfcast.sources.stages import write_reports, write_stage

_SCORED_COLUMNS = (
    "row_pos",
    "shop_id",
    "item_id",
    "brand_id",
    "actual",
    "predicted",
    "residual",
)
_EXPLAINED = ("promo", "spec_promo", "size_disc", STOCK_DAYS, "day_of_week", "lag_1")
_QUICK_CURVE = replace(QUICK, max_trees=12)
_CURVE = (
    "n_trees int, train_rmse double, val_rmse double, is_best boolean, max_trees int, "
    "patience int, n_train bigint, n_val bigint, baseline_rmse double"
)


def train_baseline_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: TreeSettings = QUICK,
) -> DataFrame:
    """Train on the training split, with its shop and brand statistics, and score every split.

    Writes `split_errors`, `test_error_histogram` and `predictor_importance` to `baseline`.
    """
    model, df = _fit_baseline(spark, data_dir, settings)
    df = df.filter(F.lit(model.n_rows > 0))
    errors = compute_error_metrics(
        model.score(df), ["split"], rivals={"baseline": model.mean_label}
    )
    # Spark does not push filters down through model scoring, so filter to the test split first.
    scored_test = model.score(filter_split(df, "test"))
    reports = write_reports(
        spark,
        resolve_output_path(spark, output_dir, "baseline"),
        split_errors=lambda: errors.select(
            "split", "n", "rmse", "mae", "baseline_rmse"
        ),
        test_error_histogram=lambda: error_histogram(scored_test),
        predictor_importance=lambda: predictor_importance(spark, model),
    )
    return reports["split_errors"]


def model_error_analysis(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: TreeSettings = QUICK,
) -> DataFrame:
    """Report the baseline model's errors on the test month per shop, per brand and overall.

    Writes `scored_rows`, `histogram` and `profile` to `test_errors`.
    """
    output_path = resolve_output_path(spark, output_dir, "test_errors")
    model, df = _fit_baseline(spark, data_dir, settings)
    scored = model.score(filter_split(df, "test")).select(*_SCORED_COLUMNS)
    staged_scores = write_stage(scored, folders.join(output_path, "scored_rows"))
    write_reports(
        spark,
        output_path,
        histogram=lambda: error_histogram(staged_scores),
        profile=lambda: compute_error_profile(staged_scores),
    )
    groups = {**SHOP_AND_BRAND, "all": "chain_id"}
    with_chain_id = staged_scores.withColumn("chain_id", F.lit(0))
    return compute_errors_by_group(
        with_chain_id, groups, rivals={"baseline": model.mean_label}
    ).drop("mae")


def cross_validate_stability(
    spark: SparkSession, data_dir: str, settings: TreeSettings = QUICK, n_folds: int = 5
) -> DataFrame:
    """Check the baseline model for overfitting on expanding folds of the training split."""
    train = filter_split(labelled_features(spark, data_dir), "train")
    folds = ExpandingFolds.of(train, ROW_ORDER, n_folds).folds
    spec = for_history_of(train, DAILY_MODEL_WITH_STATISTICS)
    return stability_by_fold(spark, folds, spec, settings, prepare=with_own_statistics)


def feature_importance(
    spark: SparkSession, data_dir: str, settings: TreeSettings = QUICK
) -> DataFrame:
    """Rank the feature table's predictors by split count and gain (loss reduction)."""
    train = filter_split(labelled_features(spark, data_dir), "train")
    model = TreeModel.fit(train, for_history_of(train), settings)
    n_train = F.lit(model.n_rows).cast("bigint")
    return predictor_importance(spark, model).withColumn("n_train", n_train)


def feature_effects(
    spark: SparkSession,
    data_dir: str,
    features: Sequence[str] = _EXPLAINED,
    settings: TreeSettings = QUICK,
) -> DataFrame:
    """Compute partial dependence on the test month over each feature's typical values.

    Importance measures how much the model relies on a feature; this shows the direction of the
    effect. Other features are held fixed, so an effect shared by two features is split between them.
    """
    df = labelled_features(spark, data_dir)
    train = filter_split(df, "train")
    spec = for_history_of(df)
    grid = typical_values(train.select(*spec.predictors), features)
    model = TreeModel.fit(train, spec, settings)
    return partial_dependence(
        model, repartition_by_hash(filter_split(df, "test"), *ROW_ORDER), grid
    )


def early_stopping_curve(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: TreeSettings = _QUICK_CURVE,
    patience: int = 4,
) -> DataFrame:
    """Train with early stopping and return the training and validation RMSE after each tree.

    Saves the model with the best number of trees as `early_stopped_model`.
    """
    df = labelled_features(spark, data_dir)
    train = filter_split(df, "train")
    val = filter_split(df, "val")
    if train.isEmpty() or val.isEmpty():
        return create_local_df(spark, [], _CURVE)

    model, val_curve = fit_until_stalled(
        train, val, for_history_of(df), settings, patience
    )
    best_n_trees = index_of_lowest(val_curve) + 1
    path = resolve_output_path(spark, output_dir, "early_stopped_model")
    train_curve, val_metrics, _ = run_concurrently(
        spark,
        lambda: model.train_curve or model.error_curve(train),
        lambda: model.evaluate(val),
        lambda: model.first_trees(best_n_trees).save(spark, path),
    )
    context = (
        settings.max_trees,
        patience,
        model.n_rows,
        val_metrics.n,
        val_metrics.baseline_rmse,
    )
    points = [
        (n_trees, train_curve[n_trees - 1], val_rmse, n_trees == best_n_trees, *context)
        for n_trees, val_rmse in enumerate(val_curve, start=1)
    ]
    return create_local_df(spark, points, _CURVE)


def _fit_baseline(
    spark: SparkSession, data_dir: str, settings: TreeSettings
) -> tuple[TreeModel, DataFrame]:
    features = labelled_features(spark, data_dir)
    train = filter_split(features, "train")
    spec = for_history_of(features, DAILY_MODEL_WITH_STATISTICS)
    [enriched] = with_statistics_of(train, features)
    return (
        TreeModel.fit(filter_split(enriched, "train"), spec, settings, labels=train),
        enriched,
    )
