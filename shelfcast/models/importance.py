"""Feature importance for fitted tree ensembles."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.models.trees import TreeModel
from shelfcast.runtime import resolve_output_dir, create_local_df
from shelfcast.sources import folders


def model_splits(spark: SparkSession, model: TreeModel) -> DataFrame:
    """Return one row per split, with its `treeID` and `gain`, from MLlib's saved node table."""
    path = folders.join(resolve_output_dir(spark), "trees")
    model.trees.write().save(path)
    nodes_df = spark.read.parquet(folders.join(path, "data")).select(
        "treeID", "nodeData.*"
    )
    return nodes_df.filter(F.col("leftChild") >= 0)


def predictor_importance(spark: SparkSession, model: TreeModel) -> DataFrame:
    """Return each predictor's split count, share of the loss reduction, and rank by each.

    Rows are ordered by descending split count. MLlib's built-in importances ignore tree weights,
    so the metrics are aggregated directly from the splits.
    """
    splits_df = model_splits(spark, model)
    loss_reduction = F.col("gain") * F.col("impurityStats")[0]
    if model.settings.learner == "boosted":
        # Every tree after the first fits twice the residual and is scaled by the step size.
        step_size = model.trees.getStepSize()
        loss_reduction *= F.when(F.col("treeID") == 0, 1.0).otherwise(
            step_size * (1 - step_size)
        )
    stats = (
        splits_df.groupBy("split.featureIndex")
        .agg(F.count("*"), F.sum(loss_reduction))
        .collect()
    )

    names = model.spec.predictors
    n_splits = dict.fromkeys(names, 0) | {
        names[index]: count for index, count, _ in stats
    }
    gains = dict.fromkeys(names, 0.0) | {names[index]: gain for index, _, gain in stats}
    total_gain = sum(gains.values()) or 1.0
    split_ranks = _rank_scores(n_splits)
    gain_ranks = _rank_scores(gains)
    return create_local_df(
        spark,
        [
            (name, n_splits[name], gains[name] / total_gain, rank, gain_ranks[name])
            for name, rank in split_ranks.items()
        ],
        "feature string, n_splits bigint, gain_share double, split_rank int, gain_rank int",
    )


def _rank_scores(scores: dict[str, float]) -> dict[str, int]:
    sorted_names = sorted(scores, key=lambda name: (-scores[name], name))
    return {name: rank for rank, name in enumerate(sorted_names, start=1)}
