"""Training data and feature specs shared by the daily models."""

from contextlib import ExitStack
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.models.settings import ModelSpec
from shelfcast.operators.features import history_columns
from shelfcast.operators.lookups import attach
from shelfcast.operators.splits import Fold
from shelfcast.operators.totals import STATISTICS, fit_statistics
from shelfcast.plans.features.feature_table import feature_stage
from shelfcast.schemas import FEATURE_TABLE, UNITS

ROW_ORDER = ("row_pos",)

DAILY_MODEL = ModelSpec(
    label=UNITS,
    predictors=tuple(
        name
        for name in FEATURE_TABLE.names
        if name not in ("row_pos", "row_id", "split", UNITS)
    ),
    ids=ROW_ORDER,
)
DAILY_MODEL_WITH_STATISTICS = DAILY_MODEL.plus(*STATISTICS)


def labelled_features(
    spark: SparkSession,
    data_dir: str,
    test_period: int | None = None,
    until: ExitStack | None = None,
) -> DataFrame:
    """Return the `feature_stage` rows with a non-null label."""
    return feature_stage(spark, data_dir, test_period, until).filter(F.isnotnull(UNITS))


def for_history_of(df: DataFrame, spec: ModelSpec = DAILY_MODEL) -> ModelSpec:
    """Return `spec` with its lag and rolling-mean features replaced by those in `df`."""
    available_cols = history_columns(df.columns)
    spec_cols = history_columns(spec.predictors)
    extra_cols = (name for name in available_cols if name not in spec_cols)
    return spec.without(*set(spec_cols) - set(available_cols)).plus(*extra_cols)


def with_statistics_of(train: DataFrame, *dfs: DataFrame) -> list[DataFrame]:
    """Compute shop and brand statistics on `train` and join them to each DataFrame."""
    lookups = fit_statistics(train)
    return [attach(df, *lookups, spread_by=ROW_ORDER) for df in dfs]


def with_own_statistics(fold: Fold) -> Fold:
    """Join shop and brand statistics from the fold's training set to both of its splits."""
    train, val = with_statistics_of(fold.train, fold.train, fold.val)
    return replace(fold, train=train, val=val)
