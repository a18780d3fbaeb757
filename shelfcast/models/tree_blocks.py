"""Executor-side routines for histogram-based tree training.

A block stores thousands of rows as three arrays: the bin index of each predictor, the target for
the next tree, and a hash of the row IDs used for sampling. A histogram has one complex-valued cell
per bin of each predictor: the real part is the target sum and the imaginary part is the row count.

This module is serialised to the executors with each task, so it imports nothing from this package.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

Block = tuple[np.ndarray, np.ndarray, np.ndarray]

BLOCK_SCHEMA = "bins binary, labels binary, hashes binary"
NODE_DTYPE = np.dtype(
    [
        ("total", complex),
        ("gain", float),
        ("predictor", int),
        ("last_bin", int),
        ("left", int),
    ]
)
SPLIT_DTYPE = np.dtype(
    [("gain", float), ("predictor", int), ("last_bin", int), ("sides", complex, 2)]
)

_BLOCK_ROWS = 30_000
# Relative tolerance, so that floating-point summation order cannot decide a split.
_EPSILON = 1e-9
# Up to this many thresholds or tree levels, vectorised comparisons beat a per-row search.
_COMPARED_THRESHOLDS, _COMPARED_LEVELS = 128, 6
# A joint histogram with this many cells fits in the CPU cache.
_JOINT_CELLS = 2**14


class Tree(NamedTuple):
    """A tree's `NODE_DTYPE` records in level order, plus its row sampling parameters.

    A right child follows its left sibling. A leaf is its own left child and routes all bins there.
    A row's sample weight is the number of thresholds in `steps` that its hash meets or exceeds
    after being mixed with `salt`.
    """

    nodes: np.ndarray
    depth: int
    salt: int
    steps: Sequence[int]

    def leaves(self, bins: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Return the leaf node ID for each index in `rows`, which must be in ascending order."""
        node_ids = np.zeros(bins.shape[1], np.uint8)
        start = 0
        end = 1
        for _ in range(min(self.depth, _COMPARED_LEVELS)):
            level = enumerate(self.nodes[start:end].tolist(), start)
            start = end
            for node_id, (*_, predictor, last_bin, left) in level:
                if left != node_id:
                    delta = (bins[predictor] > last_bin).view(np.uint8) + np.uint8(
                        left - node_id
                    )
                    node_ids += (node_ids == node_id).view(np.uint8) * delta
                    end = left + 2
        node_ids = (
            node_ids.take(rows) if len(rows) < len(node_ids) else node_ids
        ).astype(int)
        if self.depth > _COMPARED_LEVELS:
            offsets = self.nodes["predictor"] * bins.shape[1]
            left = self.nodes["left"].copy()
            last_bin = self.nodes["last_bin"].copy()
            for _ in range(self.depth - _COMPARED_LEVELS):
                node_ids = left.take(node_ids) + (
                    bins.take(offsets.take(node_ids) + rows) > last_bin.take(node_ids)
                )
        return node_ids

    def sampled(self, block: Block) -> tuple[np.ndarray, np.ndarray]:
        """Return this tree's sampled row indices and the sample weight of each row in the block."""
        _, targets, hashes = block
        if not self.steps:
            return np.arange(len(targets)), np.ones(len(targets), np.uint8)
        draws = hashes ^ np.uint32(self.salt)
        for multiplier in (0x7FEB352D, 0x846CA68B):
            draws = (draws ^ draws >> 16) * np.uint32(multiplier)
        weights = sum((draws >= threshold).view(np.uint8) for threshold in self.steps)
        return np.flatnonzero(weights > 0), weights


def packed_blocks(
    batches: Iterable[pa.RecordBatch], thresholds: Sequence[np.ndarray]
) -> Iterator[pa.RecordBatch]:
    """Bin and serialise rows of predictors, label and optional hash, yielding one row per block."""
    for table in _coalesce_batches(batches):
        yield pa.RecordBatch.from_pylist([_pack_block(table, thresholds)])


def packed_subsets(
    batches: Iterable[pa.RecordBatch], thresholds: Sequence[Sequence[np.ndarray]]
) -> Iterator[pa.RecordBatch]:
    """Like `packed_blocks`, with one block per subset. The last columns are the subset masks."""
    for table in _coalesce_batches(batches):
        values = table.select(range(table.num_columns - len(thresholds)))
        masks = table.columns[values.num_columns :]
        blocks = [
            _pack_block(values.filter(mask), edges)
            for mask, edges in zip(masks, thresholds)
        ]
        yield pa.record_batch({"blocks": [[list(block.values()) for block in blocks]]})


def unpacked(
    row: Sequence[bytes], thresholds: Sequence[np.ndarray], kept: list[int]
) -> Block:
    """Deserialise a packed block, selecting the predictor indices in `kept`."""
    bins = np.frombuffer(row[0], _bin_dtype(thresholds)).reshape(len(thresholds), -1)
    labels = np.frombuffer(row[1], f"f{len(row[1]) // bins.shape[1]}")
    return bins[kept], labels, np.frombuffer(row[2], np.uint32)


def boosted(
    block: Block, trees: Sequence[Tree], first: int, learning_rate: float
) -> Block:
    """Apply `trees`, indexed from `first`, and return a block with twice the residual as target."""
    bins, targets, hashes = block
    rows = np.arange(len(targets))
    targets = targets.astype(float)
    for tree_index, tree in enumerate(trees, first):
        predictions = means_from_totals(tree.nodes["total"]) * (
            learning_rate if tree_index else 1
        )
        targets -= predictions.take(tree.leaves(bins, rows))
        if tree_index == 0:
            targets *= 2
    return bins, targets, hashes


def histograms(
    blocks: Iterable[Block],
    tree: Tree,
    leaves: np.ndarray,
    bounds: np.ndarray,
    piece: int,
) -> Iterator[tuple[int, np.ndarray]]:
    """Build a task's histograms for `leaves`, in chunks of `piece` leaves keyed by start offset.

    Predictor `i` occupies cells `bounds[i]` to `bounds[i + 1]`. Accumulating rows is the expensive
    step, so predictors are bundled into joint histograms and recovered as their marginals.
    """
    sizes = np.diff(bounds).tolist()
    bundles = _bundle_predictors(sizes, _JOINT_CELLS // len(leaves))
    joint_hists = [
        np.zeros([len(leaves), *(sizes[i] for i in bundle)], complex)
        for bundle in bundles
    ]
    node_to_slot = np.full(len(tree.nodes), -1, np.int32)
    node_to_slot[leaves] = np.arange(len(leaves))
    for block in blocks:
        (bins, targets, _), (rows, weights) = block, tree.sampled(block)
        slots = node_to_slot.take(tree.leaves(bins, rows))
        if len(selected := np.flatnonzero(slots >= 0)) < len(targets):
            rows = rows.take(selected)
            slots = slots.take(selected)
            bins = bins.take(rows, axis=1)
            targets = targets.take(rows)
            weights = weights.take(rows)
        updates = np.empty(len(targets), complex)
        updates.real, updates.imag = np.multiply(targets, weights, dtype=float), weights
        for bundle, joint in zip(bundles, joint_hists):
            cell_index = slots.astype(np.min_scalar_type(joint.size))
            for i in bundle:
                cell_index *= sizes[i]
                cell_index += bins[i]
            np.add.at(joint.ravel(), cell_index.astype(int), updates)
    leaf_hists = np.empty((len(leaves), bounds[-1]), complex)
    for bundle in bundles:
        joint = joint_hists.pop(0)
        for i in bundle:
            axes = tuple(axis for axis, j in enumerate(bundle, 1) if j != i)
            leaf_hists[:, bounds[i] : bounds[i + 1]] = (
                joint.sum(axis=axes) if axes else joint
            )
    return (
        (start, leaf_hists[start : start + piece])
        for start in range(0, len(leaves), piece)
    )


def best_splits(
    cells: np.ndarray,
    offered: np.ndarray,
    bounds: np.ndarray,
    min_rows: int,
    min_gain: float,
) -> np.ndarray:
    """Return each histogram's highest-gain split on an `offered` predictor, as `SPLIT_DTYPE`.

    Ties resolve to the first split. The gain is 0 if there is no valid split.
    """
    left = np.hstack(
        [cells[:, low:high].cumsum(axis=1) for low, high in pairwise(bounds)]
    )
    predictors = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    right = left[:, bounds[1:][predictors] - 1] - left
    mean_diffs = means_from_totals(left) - means_from_totals(right)
    n_rows = np.maximum(left.imag + right.imag, 1)
    gains = left.imag * right.imag * (mean_diffs / n_rows) ** 2
    gains *= offered[:, predictors] & (np.minimum(left.imag, right.imag) >= min_rows)
    gains *= (gains >= min_gain) & (
        np.abs(mean_diffs) > _EPSILON * np.abs(means_from_totals(left))
    )
    best = (gains >= gains.max(axis=1, keepdims=True) * (1 - _EPSILON)).argmax(axis=1)
    splits = np.empty(len(cells), SPLIT_DTYPE)
    best_index = (np.arange(len(cells)), best)
    splits["gain"], splits["predictor"] = gains[best_index], predictors[best]
    splits["last_bin"] = best - bounds[predictors[best]]
    splits["sides"] = np.column_stack([left[best_index], right[best_index]])
    return splits


def leaf_squares(
    blocks: Iterable[Block],
    trees: Sequence[Tree],
    first: int,
    learning_rate: float | None,
) -> Iterator[tuple[int, np.ndarray]]:
    """Return the sum of squared targets per leaf, keyed by tree index.

    For boosting, an extra final entry holds the sum of squared errors over all rows after that
    tree. For a random forest, `learning_rate` is None.
    """
    sums = [np.zeros(len(tree.nodes) + 1) for tree in trees]
    for block in blocks:
        for tree_index, (tree, tree_sums) in enumerate(zip(trees, sums), first):
            (bins, targets, _), (rows, weights) = block, tree.sampled(block)
            squares = np.square(targets, dtype=float) * weights
            np.add.at(tree_sums, tree.leaves(bins, rows), squares.take(rows))
            if learning_rate is not None:
                block = boosted(block, [tree], tree_index, learning_rate)
                tree_sums[-1] += np.square(block[1]).sum() / 4
    return enumerate(sums, first)


def means_from_totals(totals: np.ndarray) -> np.ndarray:
    return totals.real / np.maximum(totals.imag, 1)


def _bundle_predictors(sizes: Sequence[int], max_cells: int) -> list[list[int]]:
    """Greedily group predictors while the product of their bin counts fits in `max_cells`."""
    bundles: list[list[int]] = []
    for predictor in sorted(range(len(sizes)), key=sizes.__getitem__, reverse=True):
        for bundle in bundles:
            n_cells = math.prod(max(sizes[i], 2) for i in (*bundle, predictor))
            if n_cells <= max_cells:
                bundle.append(predictor)
                break
        else:
            bundles.append([predictor])
    return bundles


def _pack_block(table: pa.Table, thresholds: Sequence[np.ndarray]) -> dict[str, bytes]:
    bins = np.empty((len(thresholds), len(table)), _bin_dtype(thresholds))
    for predictor, edges in enumerate(thresholds):
        bins[predictor] = _bin_values(_to_numpy(table[predictor]), edges)
    labels, *hashes = map(_to_numpy, table.columns[len(thresholds) :])
    if np.isinf(labels).any():
        raise ValueError("A label must be finite")
    arrays = {
        "bins": bins,
        "labels": _downcast_labels(labels),
        "hashes": np.array(hashes, np.int32),
    }
    return {name: array.tobytes() for name, array in arrays.items()}


def _bin_values(values: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    """Return each value's bin index: the number of thresholds strictly below it."""
    if len(thresholds) > _COMPARED_THRESHOLDS:
        return np.searchsorted(thresholds, values)
    bins = np.zeros(len(values), np.uint8)
    for threshold in thresholds:
        bins += (values > threshold).view(np.uint8)
    return bins


def _downcast_labels(labels: np.ndarray) -> np.ndarray:
    """Downcast the labels to float32 if the conversion is lossless."""
    with np.errstate(over="ignore"):
        downcast = labels.astype(np.float32)
    return downcast if (downcast == labels).all() else labels


def _bin_dtype(thresholds: Sequence[np.ndarray]) -> np.dtype:
    return np.min_scalar_type(max(map(len, thresholds)))


def _to_numpy(column: pa.ChunkedArray) -> np.ndarray:
    values = column.to_numpy()
    if np.isnan(values).any():
        raise ValueError("Neither a predictor nor a label may be NaN")
    return values


def _coalesce_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= _BLOCK_ROWS:
            yield pa.Table.from_batches(buffer)
            buffer = []
    if sum(map(len, buffer)):
        yield pa.Table.from_batches(buffer)
