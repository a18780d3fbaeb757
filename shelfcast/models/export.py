"""Trees that were grown on binned rows as an ordinary MLlib model, by way of its stored form."""

import json
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml.regression import (
    GBTRegressionModel,
    GBTRegressor,
    RandomForestRegressionModel,
    RandomForestRegressor,
)
from pyspark.sql import SparkSession

from shelfcast.models.tree_blocks import Tree, means_from_totals
from shelfcast.runtime import run_concurrently, get_shared_dir, create_local_df
from shelfcast.sources import folders


def to_mllib_model(
    spark: SparkSession,
    grown: Sequence[tuple[Tree, np.ndarray]],
    thresholds: Sequence[np.ndarray],
    estimator: GBTRegressor | RandomForestRegressor,
) -> GBTRegressionModel | RandomForestRegressionModel:
    """The result of `fit_binned` as a model with the parameters of the `estimator`."""
    kind, weights = RandomForestRegressionModel, [1.0] * len(grown)
    if isinstance(estimator, GBTRegressor):
        kind, weights = GBTRegressionModel, [1.0] + [estimator.getStepSize()] * (
            len(grown) - 1
        )

    def metadata(name: str, parameters: dict) -> dict:
        return {
            "class": f"org.apache.spark.ml.regression.{name}",
            "uid": estimator.uid,
            "timestamp": 0,
            "sparkVersion": spark.version,
            "paramMap": parameters,
            "defaultParamMap": {},
        }

    parameters = {
        param.name: value for param, value in estimator.extractParamMap().items()
    }
    sizes = {"numFeatures": len(thresholds), "numTrees": len(grown)}
    of_model = metadata(kind.__name__, parameters) | sizes
    of_tree = json.dumps(metadata("DecisionTreeRegressionModel", {}))
    weighted = [(number, of_tree, weight) for number, weight in enumerate(weights)]
    trees = create_local_df(
        spark, weighted, "treeID int, metadata string, weights double"
    )
    tables = [
        _build_node_table(number, *tree, thresholds)
        for number, tree in enumerate(grown)
    ]
    nodes = spark.createDataFrame(pa.concat_tables(tables))
    with folders.temporary(spark, get_shared_dir(spark)) as path:
        run_concurrently(
            spark,
            lambda: nodes.write.parquet(folders.join(path, "data")),
            lambda: trees.coalesce(1).write.parquet(
                folders.join(path, "treesMetadata")
            ),
            lambda: folders.publish_json(
                spark, folders.join(path, "metadata"), of_model
            ),
        )
        return kind.load(path)


def _build_node_table(
    number: int, tree: Tree, leaf_squares: np.ndarray, thresholds: Sequence[np.ndarray]
) -> pa.Table:
    nodes, squares = tree.nodes, leaf_squares.copy()
    totals = nodes["total"]
    left = nodes["left"]
    is_split = nodes["gain"] > 0
    cuts = [[] for _ in nodes]
    for node in np.flatnonzero(is_split)[::-1]:
        squares[node] = squares[left[node]] + squares[left[node] + 1]
        cuts[node].append(thresholds[nodes["predictor"][node]][nodes["last_bin"][node]])

    def if_split(values: np.ndarray | int) -> np.ndarray:
        return np.where(is_split, values, -1).astype(np.int32)

    split = {
        "featureIndex": if_split(nodes["predictor"]),
        "leftCategoriesOrThreshold": pa.array(cuts, pa.list_(pa.float64())),
        "numCategories": if_split(-1),
    }
    data = {
        "id": np.arange(len(nodes), dtype=np.int32),
        "prediction": means_from_totals(totals),
        "impurity": np.maximum(
            squares / np.maximum(totals.imag, 1) - means_from_totals(totals) ** 2, 0
        ),
        "impurityStats": np.column_stack([totals.imag, totals.real, squares]).tolist(),
        "rawCount": totals.imag.astype(np.int64),
        "gain": np.where(is_split, nodes["gain"], -1.0),
        "leftChild": if_split(left),
        "rightChild": if_split(left + 1),
        "split": pa.record_batch(split).to_struct_array(),
    }
    numbers = np.full(len(nodes), number, np.int32)
    return pa.table(
        {"treeID": numbers, "nodeData": pa.record_batch(data).to_struct_array()}
    )
