"""Fit tree ensembles on datasets too large for MLlib to keep in memory.

MLlib caches several objects per row, and once they spill it deserializes them again for every
level of every tree. This module caches binned rows in blocks, at one or two bytes per predictor,
and aggregates their histograms in one job per tree level.
"""

import math
import threading
from collections.abc import Iterator, Sequence
from contextlib import nullcontext
from dataclasses import dataclass
from functools import partial
from itertools import accumulate
from operator import add
from typing import NamedTuple

import numpy as np
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.models import tree_blocks
from shelfcast.models.binning import Subset
from shelfcast.models.settings import ModelSpec, TreeSettings
from shelfcast.models.tree_blocks import BLOCK_SCHEMA, NODE_DTYPE, SPLIT_DTYPE, Tree
from shelfcast.runtime import batching_by_rows, map_concurrently

cloudpickle.register_pickle_by_value(tree_blocks)

# One large fit uses every core and a second fills its idle time. More only add cache pressure.
_FIT_SEMAPHORE = threading.BoundedSemaphore(2)
# Likewise, keep the blocks of at most two large tables on disk at a time.
_TABLE_SEMAPHORE = threading.BoundedSemaphore(2)

_LEAST_ROWS_PER_TASK = 500_000
_MOST_ROWS_PER_TASK = 4_000_000
# Histogram cell limits: across all tasks for driver-side aggregation, per task, per shuffle chunk.
_DRIVER_CELLS = 2**22
_TASK_CELLS = 2**22
_PIECE_CELLS = 2**17
# Recompute the targets from the labels after this many trees to keep the lineage short.
_TREES_IN_A_ROW = 40
# Up to this many nodes, reapplying trees on every pass is cheaper than re-caching the blocks.
_REAPPLIED_NODES = 256


class Ensemble(NamedTuple):
    """Fitted trees with per-leaf sums of squared targets, plus the RMSE per boosting round."""

    grown: list[tuple[Tree, np.ndarray]]
    train_curve: tuple[float, ...]


def fit_binned(
    rows: DataFrame,
    predictors: Sequence[Column],
    thresholds: Sequence[np.ndarray],
    n_rows: int,
    spec: ModelSpec,
    variants: Sequence[tuple[ModelSpec, TreeSettings]],
) -> list[Ensemble]:
    """Fit one ensemble per variant on all `rows`, each using a subset of the predictors in `spec`.

    Rows are read and binned once. Cached blocks and shuffle files are released after the last fit.
    """
    spark = rows.sparkSession
    is_large = n_rows > _MOST_ROWS_PER_TASK
    predictor_indices = [variant_spec.places_in(spec) for variant_spec, _ in variants]
    growers = [
        _TreeGrower(
            settings, np.cumsum([0, *(len(thresholds[i]) + 1 for i in indices)])
        )
        for indices, (_, settings) in zip(predictor_indices, variants)
    ]
    hashes = [F.hash(*spec.ids)] if any(grower.steps for grower in growers) else []
    source = (
        rows.select(*predictors, F.col(spec.label).cast("double"), *hashes)
        .mapInArrow(
            partial(tree_blocks.packed_blocks, thresholds=thresholds), BLOCK_SCHEMA
        )
        .repartition(_task_count(spark, n_rows))
    )

    def fit(number: int) -> Ensemble:
        unpack = partial(
            tree_blocks.unpacked, thresholds=thresholds, kept=predictor_indices[number]
        )
        with _FIT_SEMAPHORE if is_large else nullcontext():
            return growers[number].fit(packed.map(unpack), n_rows)

    with _TABLE_SEMAPHORE if is_large else nullcontext():
        with batching_by_rows(spark):
            packed = source.rdd
        try:
            return map_concurrently(spark, fit, range(len(variants)))
        finally:
            packed.cleanShuffleDependencies()


def fit_binned_subsets(
    rows: DataFrame,
    predictors: Sequence[Column],
    thresholds: Sequence[Sequence[np.ndarray]],
    subsets: Sequence[Subset],
    spec: ModelSpec,
    settings: TreeSettings,
) -> list[Ensemble]:
    """Fit one ensemble per subset using that subset's thresholds, reading `rows` only once."""
    spark = rows.sparkSession
    n_rows = max(subset.n_rows for subset in subsets)
    is_large = n_rows > _MOST_ROWS_PER_TASK
    bin_offsets = [
        np.cumsum([0, *(len(edges) + 1 for edges in subset_edges)])
        for subset_edges in thresholds
    ]
    growers = [_TreeGrower(settings, offsets) for offsets in bin_offsets]
    hashes = [F.hash(*spec.ids)] if growers[0].steps else []
    subset_flags = [
        subset.condition.alias(f"_in_{i}") for i, subset in enumerate(subsets)
    ]
    pack = partial(tree_blocks.packed_subsets, thresholds=thresholds)
    source = (
        rows.select(
            *predictors, F.col(spec.label).cast("double"), *hashes, *subset_flags
        )
        .mapInArrow(pack, "blocks array<array<binary>>")
        .repartition(_task_count(spark, n_rows))
    )

    def fit(number: int) -> Ensemble:
        all_indices = list(range(len(predictors)))
        unpack = partial(
            tree_blocks.unpacked, thresholds=thresholds[number], kept=all_indices
        )
        subset_blocks = packed.map(lambda row: row.blocks[number]).filter(any)
        with _FIT_SEMAPHORE if is_large else nullcontext():
            return growers[number].fit(
                subset_blocks.map(unpack), subsets[number].n_rows
            )

    with _TABLE_SEMAPHORE if is_large else nullcontext():
        with batching_by_rows(spark):
            packed = source.rdd
        try:
            return map_concurrently(spark, fit, range(len(subsets)))
        finally:
            packed.cleanShuffleDependencies()


def _task_count(spark: SparkSession, n_rows: int) -> int:
    cores = spark.sparkContext.defaultParallelism
    full_wave_tasks = cores * math.ceil(n_rows / (cores * _MOST_ROWS_PER_TASK))
    return min(full_wave_tasks, math.ceil(n_rows / _LEAST_ROWS_PER_TASK))


@dataclass(frozen=True)
class _TreeGrower:
    settings: TreeSettings
    bounds: np.ndarray

    @property
    def steps(self) -> list[int]:
        """Row-sampling CDF scaled to 32 bits. Forests sample with replacement, boosting without."""
        rate = self.settings.row_share
        cdf = [1 - rate] if rate < 1 else []
        if self.settings.learner == "forest":
            cdf = accumulate(
                math.exp(-rate) * rate**n / math.factorial(n) for n in range(12)
            )
        return [min(int(prob * 2**32), 2**32 - 1) for prob in cdf]

    def fit(self, blocks: RDD, n_rows: int) -> Ensemble:
        results = list(self._ensemble(blocks))
        curve = tuple(math.sqrt(sum_squares[-1] / n_rows) for _, sum_squares in results)
        fitted_trees = [(tree, sum_squares[:-1]) for tree, sum_squares in results]
        return Ensemble(
            fitted_trees, curve if self.settings.learner == "boosted" else ()
        )

    def _ensemble(self, source: RDD) -> Iterator[tuple[Tree, np.ndarray]]:
        """Yield each fitted tree with its sums of squared targets.

        Small ensembles cache the blocks once; large ones hold at most two cached copies at a time.
        """
        settings, trees, n_applied = self.settings, [], 0
        rate = settings.learning_rate if settings.learner == "boosted" else None
        cached = [source.persist(StorageLevel.MEMORY_AND_DISK)]

        def apply_trees(blocks: RDD, first: int, end: int) -> RDD:
            if rate is None or first == end:
                return blocks
            pending_trees = trees[first:end]
            return blocks.map(
                lambda block: tree_blocks.boosted(block, pending_trees, first, rate)
            )

        try:
            for first in range(0, settings.max_trees, _TREES_IN_A_ROW):
                for tree_id in range(
                    first, min(first + _TREES_IN_A_ROW, settings.max_trees)
                ):
                    n_nodes = sum(len(tree.nodes) for tree in trees[n_applied:])
                    if n_nodes > _REAPPLIED_NODES and rate is not None:
                        start = (
                            (source, 0)
                            if n_applied < first
                            else (cached[-1], n_applied)
                        )
                        cached.append(
                            apply_trees(*start, tree_id).persist(
                                StorageLevel.MEMORY_AND_DISK
                            )
                        )
                        n_applied = tree_id
                    trees.append(
                        self._tree(apply_trees(cached[-1], n_applied, tree_id), tree_id)
                    )
                    if len(cached) > 1:
                        cached.pop(0).unpersist()
                sum_leaf_squares = partial(
                    tree_blocks.leaf_squares,
                    trees=trees[first:],
                    first=first,
                    learning_rate=rate,
                )
                sums_rdd = apply_trees(source, 0, first).mapPartitions(sum_leaf_squares)
                sums_rdd = sums_rdd.reduceByKey(
                    add, min(len(trees), source.getNumPartitions())
                )
                for tree_id, sum_squares in sorted(sums_rdd.collectAsMap().items()):
                    yield trees[tree_id], sum_squares
        finally:
            for blocks in cached:
                blocks.unpersist()

    def _tree(self, blocks: RDD, number: int) -> Tree:
        settings = self.settings
        n_predictors = len(self.bounds) - 1
        rng = np.random.default_rng([settings.seed % 2**64, number])
        tree = Tree(
            _make_leaves(0, np.zeros(1)), 0, int(rng.integers(2**32)), self.steps
        )
        n_candidates = (
            math.ceil(settings.feature_share * n_predictors) if settings.depth else 0
        )
        level, parents = np.zeros(1, int), None
        while len(level) and tree.depth < max(settings.depth, 1):
            feature_mask = (
                rng.random((len(level), n_predictors)).argsort(axis=1) < n_candidates
            )
            if (
                len(level) * self.bounds[-1] * blocks.getNumPartitions()
                <= _DRIVER_CELLS
            ):
                histograms = self._histograms(blocks, tree, level, parents)
                splits = self._chooser(histograms, feature_mask)
                parents = histograms[splits["gain"] > 0]
            else:
                splits = self._splits_in_tasks(blocks, tree, level, feature_mask)
                parents = None
            n_nodes = len(tree.nodes)
            tree = _apply_splits(tree, level, splits)
            level = np.arange(n_nodes, len(tree.nodes))
        return tree

    @property
    def _chooser(self) -> partial:
        limits = {
            "min_rows": self.settings.min_leaf_rows,
            "min_gain": self.settings.min_gain,
        }
        return partial(tree_blocks.best_splits, bounds=self.bounds, **limits)

    def _pieces(self, blocks: RDD, tree: Tree, leaves: np.ndarray, piece: int) -> RDD:
        kwargs = {"tree": tree, "leaves": leaves, "bounds": self.bounds, "piece": piece}
        return blocks.mapPartitions(partial(tree_blocks.histograms, **kwargs))

    def _histograms(
        self, blocks: RDD, tree: Tree, level: np.ndarray, parents: np.ndarray | None
    ) -> np.ndarray:
        """Compute node histograms. Given `parents`, derive each larger child's by subtraction."""
        if parents is None:
            return self._pieces(blocks, tree, level, len(level)).values().reduce(add)
        row_counts = tree.nodes["total"][level].imag.reshape(-1, 2)
        smaller = np.arange(0, len(level), 2) + row_counts.argmin(axis=1)
        histograms = np.empty((len(level), self.bounds[-1]), complex)
        histograms[smaller] = self._histograms(blocks, tree, level[smaller], None)
        histograms[smaller ^ 1] = parents - histograms[smaller]
        return np.where(histograms.imag > 0, histograms, 0)

    def _splits_in_tasks(
        self, blocks: RDD, tree: Tree, level: np.ndarray, offered: np.ndarray
    ) -> np.ndarray:
        """Find a wide level's splits on executors in several passes, collecting only the splits."""
        splits = np.zeros(len(level), SPLIT_DTYPE)
        find_splits = self._chooser
        row_counts = tree.nodes["total"][level].imag
        splittable = np.flatnonzero(
            (row_counts >= 2 * self.settings.min_leaf_rows) | (level == 0)
        )
        nodes_per_pass, chunk_size = (
            max(n // int(self.bounds[-1]), 1) for n in (_TASK_CELLS, _PIECE_CELLS)
        )

        def run_pass(indices: np.ndarray) -> np.ndarray:
            mask = offered[indices]
            chunks = self._pieces(blocks, tree, level[indices], chunk_size)
            n_tasks = min(
                math.ceil(len(indices) / chunk_size), blocks.getNumPartitions()
            )
            histograms = chunks.reduceByKey(
                add, n_tasks, lambda first: first // chunk_size
            )
            splits_rdd = histograms.map(
                lambda kv: (kv[0], find_splits(kv[1], mask[kv[0] :][:chunk_size]))
            )
            parts = sorted(splits_rdd.collectAsMap().items())
            splits_rdd.cleanShuffleDependencies()
            return np.concatenate([part for _, part in parts])

        for first in range(0, len(splittable), nodes_per_pass):
            splits[splittable[first : first + nodes_per_pass]] = run_pass(
                splittable[first : first + nodes_per_pass]
            )
        return splits


def _make_leaves(first: int, totals: np.ndarray) -> np.ndarray:
    nodes = np.zeros(len(totals), NODE_DTYPE)
    nodes["total"], nodes["left"] = totals, first + np.arange(len(totals))
    nodes["last_bin"] = np.iinfo(int).max
    return nodes


def _apply_splits(tree: Tree, level: np.ndarray, splits: np.ndarray) -> Tree:
    """Return the tree extended by one level, applying the splits with positive gain."""
    nodes = tree.nodes.copy()
    has_gain = splits["gain"] > 0
    if tree.depth == 0:
        nodes["total"] = splits["sides"].sum()
    for name in ("gain", "predictor", "last_bin"):
        nodes[name][level[has_gain]] = splits[name][has_gain]
    nodes["left"][level[has_gain]] = len(nodes) + 2 * np.arange(has_gain.sum())
    children = _make_leaves(len(nodes), splits["sides"][has_gain].ravel())
    return tree._replace(nodes=np.concatenate([nodes, children]), depth=tree.depth + 1)
