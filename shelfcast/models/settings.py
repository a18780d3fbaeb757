"""Model specifications and tree ensemble hyperparameters."""

import json
import math
from dataclasses import asdict, dataclass, replace
from typing import Literal

from pyspark.ml.regression import GBTRegressor, RandomForestRegressor
from pyspark.sql import SparkSession

from shelfcast.operators.splits import SEED
from shelfcast.runtime import create_local_df
from shelfcast.sources.stages import safe_overwrite_writer


@dataclass(frozen=True)
class ModelSpec:
    """The label, predictor and row ID columns of a model."""

    label: str
    predictors: tuple[str, ...]
    ids: tuple[str, ...]

    def plus(self, *names: str) -> "ModelSpec":
        return replace(self, predictors=(*self.predictors, *names))

    def without(self, *names: str) -> "ModelSpec":
        if unknown := set(names) - set(self.predictors):
            raise ValueError(f"Not among the predictors: {', '.join(sorted(unknown))}")
        remaining = tuple(name for name in self.predictors if name not in names)
        return replace(self, predictors=remaining)

    def places_in(self, superset: "ModelSpec") -> list[int]:
        """Return the index of each distinct predictor in `superset.predictors`."""
        return list(map(superset.predictors.index, dict.fromkeys(self.predictors)))


@dataclass(frozen=True)
class TreeSettings:
    """Size and regularisation hyperparameters. Random forests ignore the learning rate.

    `min_gain` is the minimum variance reduction, per row in a node, required to split that node.
    """

    learner: Literal["boosted", "forest"] = "boosted"
    max_trees: int = 100
    learning_rate: float = 0.1
    max_depth: int = 5
    max_leaves: int | None = None
    min_leaf_rows: int = 20
    row_share: float = 1.0
    feature_share: float = 1.0
    max_bins: int = 255
    min_gain: float = 0.0
    seed: int = SEED

    def __post_init__(self) -> None:
        if self.learner not in ("boosted", "forest"):
            raise ValueError(
                f"The learner is 'boosted' or 'forest', not {self.learner!r}"
            )

    @property
    def depth(self) -> int:
        """Effective max depth. MLlib grows trees level-wise, so `max_leaves` caps the depth."""
        if self.max_leaves is None:
            return self.max_depth
        return min(self.max_depth, math.ceil(math.log2(self.max_leaves)))

    def describe(self) -> str:
        """Return a short summary of the settings for reports."""
        size = f"{self.max_trees} trees of depth {self.depth}"
        if self.learner == "forest":
            return f"random forest, {size}"
        return f"gradient boosting, {size}, learning rate {self.learning_rate:g}"

    def estimator(
        self, features_col: str, label_col: str
    ) -> GBTRegressor | RandomForestRegressor:
        """Build an MLlib estimator with these settings and `predicted` as its output column."""
        common_params = {
            "featuresCol": features_col,
            "labelCol": label_col,
            "predictionCol": "predicted",
            "maxDepth": self.depth,
            "minInstancesPerNode": self.min_leaf_rows,
            "subsamplingRate": self.row_share,
            "featureSubsetStrategy": (
                "all" if self.feature_share == 1 else str(self.feature_share)
            ),
            "maxBins": self.max_bins,
            "minInfoGain": self.min_gain,
            "seed": self.seed,
        }
        if self.learner == "forest":
            return RandomForestRegressor(numTrees=self.max_trees, **common_params)
        # MLlib fits each tree to twice the residual, so its step size is half the learning rate.
        step = self.learning_rate / 2
        return GBTRegressor(
            lossType="squared", maxIter=self.max_trees, stepSize=step, **common_params
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the settings to a directory as one JSON line, overwriting previous settings."""
        json_df = create_local_df(spark, [(json.dumps(asdict(self)),)], "value string")
        safe_overwrite_writer(json_df, path).text(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "TreeSettings":
        """Load saved settings, or a JSON file of overrides to the defaults."""
        [(text,)] = spark.read.text(path, wholetext=True).collect()
        return cls(**json.loads(text))


# For trial runs: each tree level costs a pass over the data, so use few trees and large steps.
QUICK = TreeSettings(max_trees=8, learning_rate=0.5, max_depth=4, max_bins=64)
STANDARD = TreeSettings()
# Full-size settings tuned for daily sales.
TUNED = TreeSettings(
    max_trees=966,
    learning_rate=0.01356,
    max_depth=14,
    min_leaf_rows=16,
    row_share=0.559,
    feature_share=0.694,
    max_bins=449,
)
PRESETS = {
    "quick": QUICK,
    "standard": STANDARD,
    "tuned": TUNED,
    # Full-size challengers to the standard model: a high learning rate, a low learning rate with
    # many trees, and a random forest.
    "eager": TreeSettings(learning_rate=0.3, max_depth=6, min_leaf_rows=1),
    "patient": TreeSettings(
        max_trees=1000, learning_rate=0.03, max_depth=6, min_leaf_rows=1
    ),
    "forest": TreeSettings(learner="forest", max_depth=10, feature_share=0.5),
}
