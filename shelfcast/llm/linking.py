"""Cluster similar items from hash buckets without comparing all pairs in each bucket."""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.components import connected_components
from shelfcast.llm.scratch import Materializer
from shelfcast.llm.skew import salted_join


def cluster_items(
    members: DataFrame,
    contents: DataFrame,
    match_fn: Callable[[pa.Array, pa.Array], list[bool]],
    materialize: Materializer,
    prefilter: Callable[[Column, Column], Column] = lambda left, right: F.lit(True),
) -> DataFrame:
    """Return the `item` and cluster `label` of each item that matches another in a shared bucket.

    `members` is a materialized DataFrame of `bucket`, `item`, `rank` and `outline`. `outline` is a
    summary struct with the item's `size` and `reach`, the maximum size of any matching item.
    `prefilter` can prune more pairs using other fields of the struct. `contents` has one row per
    `item` with its `content`, which `match_fn` uses to verify the remaining pairs in batches.

    The result is equivalent to an all-pairs comparison within each bucket. Members are first
    compared only with their bucket's leader (lowest rank), which clusters a group of duplicates in
    linear time. That leaves only cross-cluster pairs. Their summaries are compared in a salted join
    that spreads the work across tasks and emits only candidate pairs. Its cost per bucket is the
    number of items outside the largest cluster times the members within their size bound.
    """

    def is_candidate(left: Column, right: Column) -> Column:
        sizes_compatible = (left["size"] <= right["reach"]) & (
            right["size"] <= left["reach"]
        )
        return sizes_compatible & prefilter(left, right)

    def verify(pairs: DataFrame) -> DataFrame:
        return materialize(_verify_pairs(pairs, contents, match_fn))

    leader_struct = F.struct("rank", "item", "outline")
    leaders = members.groupBy("bucket").agg(F.min(leader_struct).alias("leader"))
    with_leader = salted_join(members.drop("rank"), leaders, "bucket", ["item"])
    non_leaders = materialize(with_leader.filter(F.col("item") != F.col("leader.item")))
    leader_pairs = non_leaders.filter(
        is_candidate(F.col("leader.outline"), F.col("outline"))
    ).select(F.col("leader.item").alias("left"), F.col("item").alias("right"))
    clusters = connected_components(
        verify(materialize(leader_pairs.distinct())), materialize
    )

    cross_cluster_pairs = materialize(
        _find_cross_cluster_pairs(
            non_leaders.drop("leader"), clusters, is_candidate, materialize
        )
    )
    if cross_cluster_pairs.isEmpty():
        return clusters
    matched_pairs = verify(cross_cluster_pairs).join(
        cross_cluster_pairs, ["left", "right"]
    )
    edge_cols = F.col("left_label").alias("left"), F.col("right_label").alias("right")
    return merge_clusters(clusters, matched_pairs.select(*edge_cols), materialize)


def merge_clusters(
    clusters: DataFrame, edges: DataFrame, materialize: Materializer
) -> DataFrame:
    """Merge the clusters of each (`left`, `right`) label pair.

    An unclustered item uses its own ID as its label.
    """
    components = connected_components(materialize(edges.distinct()), materialize)
    label_mapping = components.select(
        F.col("item").alias("label"), F.col("label").alias("merged")
    )
    joined = salted_join(clusters, label_mapping, "label", ["item"], "left")
    relabelled = joined.select("item", F.coalesce("merged", "label").alias("label"))
    return materialize(relabelled.unionByName(components).distinct())


def _find_cross_cluster_pairs(
    non_leaders: DataFrame,
    clusters: DataFrame,
    is_candidate: Callable[[Column, Column], Column],
    materialize: Materializer,
) -> DataFrame:
    """Return candidate pairs that share a bucket but belong to different clusters.

    One side of each pair is outside the bucket's largest cluster, to avoid self-joining it.
    """
    labelled = materialize(
        non_leaders.join(clusters, "item", "left").withColumn(
            "label", F.coalesce("label", "item")
        )
    )
    largest_cluster = F.max_by("label", F.struct("count", "label"))
    multi_cluster_buckets = (
        labelled.groupBy("bucket", "label")
        .agg(F.count("*").alias("count"), F.min("outline.size").alias("least_size"))
        .groupBy("bucket")
        .agg(
            largest_cluster.alias("largest"),
            F.min("least_size").alias("least_size"),
            F.count("*").alias("n_classes"),
        )
        .filter(F.col("n_classes") > 1)
    )
    unresolved_members = materialize(
        salted_join(labelled, multi_cluster_buckets, "bucket", ["item"])
    )
    is_minority = F.col("label") != F.col("largest")
    minority_members = unresolved_members.filter(
        is_minority & (F.col("outline.reach") >= F.col("least_size"))
    ).select("bucket", F.struct("item", "label", "outline").alias("other"))
    size_bounds = minority_members.groupBy("bucket").agg(
        F.max("other.outline.reach").alias("furthest")
    )
    candidates = salted_join(unresolved_members, size_bounds, "bucket", ["item"])
    candidates = materialize(
        candidates.filter(F.col("outline.size") <= F.col("furthest"))
    )
    return (
        salted_join(candidates, minority_members, "bucket", ["item"])
        .filter(~is_minority | (F.col("label") < F.col("other.label")))
        .filter(is_candidate(F.col("outline"), F.col("other.outline")))
        .select(
            F.col("item").alias("left"),
            F.col("other.item").alias("right"),
            F.col("label").alias("left_label"),
            F.col("other.label").alias("right_label"),
        )
        .distinct()
    )


def _verify_pairs(
    pairs: DataFrame,
    contents: DataFrame,
    match_fn: Callable[[pa.Array, pa.Array], list[bool]],
) -> DataFrame:
    def filter_matches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            is_match = pa.array(
                match_fn(batch["left_content"], batch["right_content"]), pa.bool_()
            )
            yield batch.select(["left", "right"]).filter(is_match)

    def get_content(side: str) -> Column:
        side_content = F.when(F.col("item") == F.col(side), F.col("content"))
        return F.first(side_content, ignorenulls=True).alias(f"{side}_content")

    pair_items = pairs.select(
        "left", "right", F.explode(F.array("left", "right")).alias("item")
    )
    return (
        salted_join(pair_items, contents, "item", ["left", "right"])
        .repartition("left", "right")
        .groupBy("left", "right")
        .agg(get_content("left"), get_content("right"))
        .mapInArrow(filter_matches, "left long, right long")
    )
