"""Connected components by repeated contraction (Łącki, Mirrokni and Włodarczyk, 2018)."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.scratch import Materializer
from shelfcast.llm.skew import salted_join
from shelfcast.runtime import ConfigLimit

# The graph is contracted until it has at most this many edges, then labelled in a single task.
EDGES_PER_TASK = ConfigLimit("spark.shelfcast.llm.linksPerTask", 50_000)


def connected_components(
    edges: DataFrame, materialize: Materializer, depth: int = 0
) -> DataFrame:
    """Return each vertex (`item`) in the edge list with the `label` of its connected component.

    `edges` must be materialized and have `left` and `right` columns. A label is one of the
    component's own vertices. Each round merges every vertex into the neighbour with the smallest
    hash, which removes a constant fraction of the vertices regardless of graph topology.
    """
    if edges.count() <= EDGES_PER_TASK.of(edges.sparkSession):
        local_edges = edges.select("left", "right").coalesce(1)
        return materialize(
            local_edges.mapInArrow(_label_components_locally, "item long, label long")
        )
    incident_edges = edges.select(
        F.explode(F.array("left", "right")).alias("item"), "left", "right"
    )
    left_hash, right_hash = (
        F.xxhash64(side, F.lit(depth)) for side in ("left", "right")
    )
    min_endpoint = F.when(left_hash < right_hash, F.col("left")).otherwise(
        F.col("right")
    )
    merge_target = F.min_by(min_endpoint, F.least(left_hash, right_hash))
    merge_map = materialize(
        incident_edges.groupBy("item").agg(merge_target.alias("into"))
    )
    for side in ("left", "right"):
        joined = salted_join(
            edges, merge_map.withColumnRenamed("item", side), side, ["left", "right"]
        )
        edges = joined.drop(side).withColumnRenamed("into", side)
        edges = materialize(
            edges.distinct() if side == "left" else _normalize_edges(edges)
        )
    labels = connected_components(edges, materialize, depth + 1).withColumnRenamed(
        "item", "into"
    )
    labelled = salted_join(merge_map, labels, "into", ["item"], "left")
    return materialize(
        labelled.select("item", F.coalesce("label", "into").alias("label"))
    )


def _normalize_edges(edges: DataFrame) -> DataFrame:
    endpoints = F.least("left", "right").alias("left"), F.greatest(
        "left", "right"
    ).alias("right")
    return edges.filter(F.col("left") != F.col("right")).select(*endpoints).distinct()


def _label_components_locally(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    parents: dict[int, int] = {}

    def find_root(vertex: int) -> int:
        while (parent := parents.setdefault(vertex, vertex)) != vertex:
            parents[vertex] = vertex = parents[parent]
        return vertex

    for batch in batches:
        for left, right in zip(batch["left"].to_pylist(), batch["right"].to_pylist()):
            min_root, max_root = sorted((find_root(left), find_root(right)))
            parents[max_root] = min_root
    vertices = list(parents)
    labels = np.array([find_root(vertex) for vertex in vertices], np.int64)
    yield pa.record_batch({"item": np.array(vertices, np.int64), "label": labels})
