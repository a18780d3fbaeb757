"""Group-mean baselines for benchmarking trained models."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.numeric import row_mean
from shelfcast.models.validation import STABILITY_TOLERANCE
from shelfcast.operators.errors import with_residual
from shelfcast.operators.lookups import Lookup, attach
from shelfcast.operators.splits import ExpandingFolds
from shelfcast.runtime import checkpoint_df, run_concurrently, create_local_df
from shelfcast.schemas import UNITS

MEAN_PREDICTORS = {
    "shop_mean": "shop_id",
    "brand_mean": "brand_id",
    "item_mean": "item_id",
}

# Scores this close differ only by the order of summation, and count as a tie.
_TIE_TOLERANCE = 1e-12
_COMPARISON_SCHEMA = (
    "candidate string, train_rmse double, val_rmse double, val_mae double, "
    "is_stable boolean, is_best boolean"
)


def score_by_group_mean(
    train_df: DataFrame, df: DataFrame, key: str, label: str = UNITS
) -> DataFrame:
    """Score each row of `df` with the mean training label for its key.

    Null or unseen keys fall back to the global training mean, or 0 if there is none.
    """
    grouped = train_df.filter(F.isnotnull(label)).groupBy(key)
    lookup = Lookup.computed(
        grouped.agg(F.sum(label).alias("_sum"), F.count("*").alias("_n")), [key]
    )
    global_mean = lookup.rows.agg(F.sum("_sum") / F.sum("_n")).scalar()
    predicted = F.coalesce(F.col("_sum") / F.col("_n"), global_mean, F.lit(0.0))
    scored_df = attach(df, lookup).withColumn("predicted", predicted).drop("_sum", "_n")
    return with_residual(scored_df, label)


def compare_group_means(
    df: DataFrame,
    order_by: Sequence[str],
    candidates: Mapping[str, str] = MEAN_PREDICTORS,
    n_folds: int = 3,
    label: str = UNITS,
) -> DataFrame:
    """Cross-validate each candidate key's group mean on expanding folds and flag the best.

    A single scan counts rows per candidate, key, block and label. The means and their errors are
    derived from those counts for all candidates and folds at once.
    """
    spark = df.sparkSession
    group_cols = ["candidate", "key"]
    folds = ExpandingFolds.of(df.filter(F.isnotnull(label)), order_by, n_folds)
    keys = [F.col(key).alias(name) for name, key in candidates.items()]
    unpivoted_df = folds.rows.unpivot(["block", label], keys, *group_cols)
    counts_df = checkpoint_df(unpivoted_df.groupBy(*unpivoted_df.columns).count())

    block, fold_ids = F.col("block"), range(n_folds)
    means = [
        _weighted_mean(F.col(label), block <= fold).alias(f"mean_{fold}")
        for fold in fold_ids
    ]
    means_by_key, [global_means] = run_concurrently(
        spark,
        lambda: Lookup.computed(counts_df.groupBy(*group_cols).agg(*means), group_cols),
        counts_df.agg(*means).collect,
    )
    errors = [
        F.col(label) - F.coalesce(f"mean_{fold}", F.lit(global_means[fold]))
        for fold in fold_ids
    ]
    scores = (
        attach(counts_df, means_by_key, spread_by=["block", label])
        .groupBy("candidate")
        .agg(
            row_mean(
                [
                    F.sqrt(_weighted_mean(e * e, block <= fold))
                    for fold, e in enumerate(errors)
                ]
            ),
            row_mean(
                [
                    F.sqrt(_weighted_mean(e * e, block == fold + 1))
                    for fold, e in enumerate(errors)
                ]
            ),
            row_mean(
                [
                    _weighted_mean(F.abs(e), block == fold + 1)
                    for fold, e in enumerate(errors)
                ]
            ),
        )
        .collect()
    )
    scores.sort(key=lambda score: list(candidates).index(score.candidate))
    min_rmse = min((val_rmse for _, _, val_rmse, _ in scores), default=0.0)
    best = next(
        (
            name
            for name, _, val_rmse, _ in scores
            if val_rmse - min_rmse < _TIE_TOLERANCE
        ),
        None,
    )
    rows = [
        (
            name,
            train_rmse,
            val_rmse,
            val_mae,
            val_rmse - train_rmse < STABILITY_TOLERANCE,
            name == best,
        )
        for name, train_rmse, val_rmse, val_mae in scores
    ]
    return create_local_df(spark, rows, _COMPARISON_SCHEMA)


def _weighted_mean(value: Column, condition: Column) -> Column:
    weight = F.when(condition, F.col("count"))
    return F.sum(value * weight) / F.sum(weight)
