"""Train, score and persist tree ensembles. Predictors are always matched by name."""

import logging
import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass, field, replace

import numpy as np
from pyspark import SparkContext, StorageLevel
from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import GBTRegressionModel, RandomForestRegressionModel
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from shelfcast.models.binned_fit import fit_binned, fit_binned_subsets
from shelfcast.models.binning import (
    Subset,
    composite_sort_key,
    compute_split_thresholds,
    compute_subset_thresholds,
)
from shelfcast.models.export import to_mllib_model
from shelfcast.models.settings import ModelSpec, TreeSettings
from shelfcast.operators.errors import compute_error_metrics, with_residual
from shelfcast.runtime import MLLIB_ROWS, map_concurrently, get_shared_dir
from shelfcast.sources import folders
from shelfcast.sources.tables import require_columns

logger = logging.getLogger(__name__)

# Replaces null predictors. It is lower than any real value, so one split can isolate it.
MISSING_SENTINEL = -1e30

_FEATURES_COLUMN = "_features"
_SUMMARY_FILE = "_summary.json"
_ROWS_FOR_ONE_TASK = 10_000
_MOST_ROWS_PER_TASK = 2_000_000


@dataclass(frozen=True)
class TreeModel:
    """A fitted ensemble. `pipeline` is a standard MLlib pipeline that includes null handling.

    `train_curve` holds the training RMSE after each tree if it was recorded during the fit, as in
    block-based boosting. Otherwise it is empty.
    """

    pipeline: PipelineModel
    spec: ModelSpec
    settings: TreeSettings
    n_rows: int
    mean_label: float
    train_curve: tuple[float, ...] = field(default=(), compare=False)

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        spec: ModelSpec,
        settings: TreeSettings,
        labels: DataFrame | None = None,
    ) -> "TreeModel":
        """Fit on all labelled rows. If there are none, the model predicts 0.

        Rows are first hash-partitioned by ID, so the result is independent of the input layout and
        the cluster size. `labels` can supply the same rows before expensive predictor joins, in
        which case the row statistics are computed from it.

        Inputs above `MLLIB_ROWS` rows use block-based training. It produces the same trees, except
        that ties always resolve to the first split, and the same seed samples different rows and
        predictors for random forests or when subsampling is enabled.
        """
        return cls.fit_each(df, [(spec, settings)], labels)[0]

    @classmethod
    def fit_each(
        cls,
        df: DataFrame,
        variants: Sequence[tuple[ModelSpec, TreeSettings]],
        labels: DataFrame | None = None,
    ) -> list["TreeModel"]:
        """Fit one model per (spec, settings) pair as in `fit`, sharing blocks for large inputs.

        All variants must have the same label, IDs, seed and number of bins.
        """
        if not variants:
            return []
        spec = _merge_specs(variants)
        require_columns(
            df, [spec.label, *spec.predictors, *spec.ids], "the training rows"
        )
        spark = df.sparkSession
        # MLlib only truncates the lineage of a long fit if a checkpoint directory is set.
        get_shared_dir(spark)
        labelled_df = df.filter(F.isnotnull(spec.label))
        [full_set], [mean_label], sort_key = _compute_subset_stats(
            df if labels is None else labels, spec, F.lit(True)
        )
        n_rows = full_set.n_rows
        if n_rows == 0:
            logger.warning(
                "No row has a value in %s; the model will predict 0", spec.label
            )
            labelled_df = spark.range(1).select(
                *(F.lit(0.0).alias(name) for name in df.columns)
            )

        train_df = labelled_df.repartition(full_set.n_tasks, *spec.ids)
        train_df = train_df.sortWithinPartitions(*spec.ids)
        if use_blocks := n_rows > MLLIB_ROWS.of(spark):
            inputs = list(map(F.expr, _input_expressions(spec).values()))
            shared_settings = variants[0][1]
            if sort_key is None:
                thresholds = compute_split_thresholds(
                    labelled_df,
                    inputs,
                    train_df.select(*spec.ids),
                    n_rows,
                    shared_settings,
                )
            else:
                [thresholds] = compute_subset_thresholds(
                    labelled_df, inputs, spec.ids, sort_key, [full_set], shared_settings
                )
            ensembles = fit_binned(
                labelled_df, inputs, thresholds, n_rows, spec, variants
            )

        def build_model(index: int) -> "TreeModel":
            variant_spec, settings = variants[index]
            if use_blocks:
                fitted_trees, curve = ensembles[index]
                variant_thresholds = [
                    thresholds[i] for i in variant_spec.places_in(spec)
                ]
                estimator = settings.estimator(_FEATURES_COLUMN, variant_spec.label)
                mllib_model = to_mllib_model(
                    spark, fitted_trees, variant_thresholds, estimator
                )
            else:
                mllib_model = _fit_by_mllib(train_df, variant_spec, settings)
                curve = ()
            pipeline = PipelineModel(
                [*_build_feature_stages(variant_spec), mllib_model]
            )
            return cls(
                pipeline, variant_spec, settings, n_rows, mean_label or 0.0, curve
            )

        return map_concurrently(spark, build_model, range(len(variants)))

    @classmethod
    def fit_subsets(
        cls, df: DataFrame, spec: ModelSpec, settings: TreeSettings, *conditions: Column
    ) -> list["TreeModel"]:
        """Fit one model per filter condition as in `fit`, sharing scans for large inputs."""
        require_columns(
            df, [spec.label, *spec.predictors, *spec.ids], "the training rows"
        )
        spark = df.sparkSession
        subsets, mean_labels, sort_key = _compute_subset_stats(df, spec, *conditions)
        if min((subset.n_rows for subset in subsets), default=0) <= MLLIB_ROWS.of(
            spark
        ):
            subset_dfs = map(df.where, conditions)
            return map_concurrently(
                spark, lambda rows: cls.fit(rows, spec, settings), subset_dfs
            )

        labelled_df = df.filter(F.isnotnull(spec.label))
        inputs = list(map(F.expr, _input_expressions(spec).values()))

        def compute_thresholds(subset: Subset) -> list[np.ndarray]:
            subset_df = labelled_df.filter(subset.condition)
            ids_df = subset_df.select(*spec.ids).repartition(subset.n_tasks, *spec.ids)
            ids_df = ids_df.sortWithinPartitions(*spec.ids)
            return compute_split_thresholds(
                subset_df, inputs, ids_df, subset.n_rows, settings
            )

        if sort_key is None:
            thresholds = map_concurrently(spark, compute_thresholds, subsets)
        else:
            thresholds = compute_subset_thresholds(
                labelled_df, inputs, spec.ids, sort_key, subsets, settings
            )
        ensembles = fit_binned_subsets(
            labelled_df, inputs, thresholds, subsets, spec, settings
        )

        def build_model(index: int) -> "TreeModel":
            (fitted_trees, curve), estimator = ensembles[index], settings.estimator(
                _FEATURES_COLUMN, spec.label
            )
            mllib_model = to_mllib_model(
                spark, fitted_trees, thresholds[index], estimator
            )
            pipeline = PipelineModel([*_build_feature_stages(spec), mllib_model])
            return cls(
                pipeline,
                spec,
                settings,
                subsets[index].n_rows,
                mean_labels[index],
                curve,
            )

        return map_concurrently(spark, build_model, range(len(subsets)))

    @property
    def trees(self) -> GBTRegressionModel | RandomForestRegressionModel:
        return self.pipeline.stages[-1]

    def predict(self, df: DataFrame) -> DataFrame:
        """Add a `predicted` column to a batch or streaming DataFrame."""
        require_columns(df, self.spec.predictors, "the rows to score")
        return self.pipeline.transform(df).select(*df.columns, "predicted")

    def score(self, df: DataFrame) -> DataFrame:
        """Add `predicted`, `actual` and `residual` columns."""
        return with_residual(self.predict(df), self.spec.label)

    def evaluate(self, df: DataFrame) -> Row:
        """Return `compute_error_metrics` for `df`, with `baseline_rmse` for the mean label."""
        [metrics] = compute_error_metrics(
            self.score(df), rivals={"baseline": self.mean_label}
        ).collect()
        return metrics

    def error_curve(self, df: DataFrame) -> list[float]:
        """Return the RMSE after each boosting iteration, computed in one pass over `df`."""
        labelled_df = df.filter(F.isnotnull(self.spec.label))
        features_df = PipelineModel(self.pipeline.stages[:-1]).transform(labelled_df)
        return [
            math.sqrt(loss)
            for loss in self.trees.evaluateEachIteration(features_df, "squared")
        ]

    def first_trees(self, n_trees: int) -> "TreeModel":
        """Return a boosted model truncated to its first `n_trees` trees, without rereading data."""
        if (
            self.settings.learner != "boosted"
            or not 1 <= n_trees <= self.settings.max_trees
        ):
            raise ValueError(
                f"Cannot keep {n_trees} trees of: {self.settings.describe()}"
            )
        stages = [*self.pipeline.stages[:-1], _truncate_ensemble(self.trees, n_trees)]
        settings = replace(self.settings, max_trees=n_trees)
        curve = self.train_curve[:n_trees]
        return replace(
            self, pipeline=PipelineModel(stages), settings=settings, train_curve=curve
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model over any previous one. The summary is written last as a commit marker."""
        if not folders.contains_only(
            spark, path, f"{{metadata,stages,{_SUMMARY_FILE},.*.crc,.draft-*}}"
        ):
            raise FileExistsError(f"{path} holds something other than an earlier model")
        self.pipeline.write().overwrite().save(path)
        summary = {
            "spec": asdict(self.spec),
            "settings": asdict(self.settings),
            "n_rows": self.n_rows,
            "mean_label": self.mean_label,
        }
        folders.publish_json(spark, folders.join(path, _SUMMARY_FILE), summary)

    @staticmethod
    def is_saved(spark: SparkSession, path: str) -> bool:
        return folders.exists(spark, folders.join(path, _SUMMARY_FILE))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "TreeModel":
        """Load a model written by a completed `save`."""
        summary = folders.read_json(spark, folders.join(path, _SUMMARY_FILE))
        spec = summary["spec"]
        return cls(
            PipelineModel.load(path),
            ModelSpec(spec["label"], tuple(spec["predictors"]), tuple(spec["ids"])),
            TreeSettings(**summary["settings"]),
            summary["n_rows"],
            summary["mean_label"],
        )


def _merge_specs(variants: Sequence[tuple[ModelSpec, TreeSettings]]) -> ModelSpec:
    """Return a spec with the union of all variants' predictors."""
    if (
        len(
            {
                (spec.label, tuple(spec.ids), settings.seed, settings.max_bins)
                for spec, settings in variants
            }
        )
        > 1
    ):
        raise ValueError(
            "Models fitted together need the same label, ids, seed and number of bins"
        )
    names = dict.fromkeys(name for spec, _ in variants for name in spec.predictors)
    return replace(variants[0][0], predictors=tuple(names))


def _compute_subset_stats(
    df: DataFrame, spec: ModelSpec, *conditions: Column
) -> tuple[list[Subset], list[float | None], Column | None]:
    """Compute each condition's `Subset` of labelled rows and its mean label in one pass.

    Also returns the `composite_sort_key` of the ID columns, or None if there isn't one.
    """
    labels = [F.when(condition, F.col(spec.label)) for condition in conditions]
    id_aggs = [
        F.struct(F.min(name), F.max(name)) for name in spec.ids if name in df.columns
    ]
    label_aggs = F.array(*map(F.count, labels)), F.array(*map(F.avg, labels))
    [(counts, means, *id_ranges)] = df.agg(*label_aggs, *id_aggs).collect()
    subsets = [
        Subset(condition, n, _task_count(n)) for condition, n in zip(conditions, counts)
    ]
    return (
        subsets,
        means,
        (
            composite_sort_key(spec.ids, id_ranges)
            if 0 < len(id_ranges) == len(spec.ids)
            else None
        ),
    )


def _fit_by_mllib(
    rows: DataFrame, spec: ModelSpec, settings: TreeSettings
) -> GBTRegressionModel | RandomForestRegressionModel:
    features_df = PipelineModel(_build_feature_stages(spec)).transform(rows)
    # MLlib scans its input four times before caching its own representation. Persist to disk to
    # leave memory for that cache.
    train_df = features_df.select(spec.label, _FEATURES_COLUMN).persist(
        StorageLevel.DISK_ONLY
    )
    try:
        return settings.estimator(_FEATURES_COLUMN, spec.label).fit(train_df)
    finally:
        train_df.unpersist()


def _input_expressions(spec: ModelSpec) -> dict[str, str]:
    """Map each model input column to the SQL that casts its predictor and fills nulls."""
    return {
        f"_input_{name}": f"coalesce(double(`{name}`), {MISSING_SENTINEL}) AS `_input_{name}`"
        for name in spec.predictors
    }


def _build_feature_stages(spec: ModelSpec) -> list[Transformer]:
    inputs = _input_expressions(spec)
    return [
        SQLTransformer(
            statement=f"SELECT *, {', '.join(inputs.values())} FROM __THIS__"
        ),
        VectorAssembler(inputCols=list(inputs), outputCol=_FEATURES_COLUMN),
    ]


def _truncate_ensemble(
    ensemble: GBTRegressionModel, n_trees: int
) -> GBTRegressionModel:
    """Keep the first `n_trees` trees. Only MLlib's Java API can build a model from given trees."""
    jvm = SparkContext.getOrCreate()._jvm
    java_model = ensemble._to_java()
    trees = java_model.trees()[:n_trees]
    weights = java_model.treeWeights()[:n_trees]
    truncated = jvm.org.apache.spark.ml.regression.GBTRegressionModel(
        java_model.uid(), trees, weights
    )
    return GBTRegressionModel._from_java(truncated.copy(java_model.extractParamMap()))


def _task_count(n_rows: int) -> int:
    """Return a task count that doubles as rows quadruple, until the per-task row limit applies.

    MLlib samples within each partition, so this must depend only on the row count.
    """
    doublings = math.ceil(math.log2(max(n_rows / _ROWS_FOR_ONE_TASK, 2)) / 2)
    return max(2**doublings, math.ceil(n_rows / _MOST_ROWS_PER_TASK))
