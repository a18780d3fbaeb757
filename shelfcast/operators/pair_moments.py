"""Per-partition step of a wide correlation: compute pairwise column moments by matrix products.

This module is shipped to the executors with the task, so it imports nothing from this package.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

MOMENTS_SCHEMA = (
    "a int, b int, n double, origin_a double, origin_b double, mean_a double, mean_b double, "
    "saa double, sbb double, sab double"
)


def partition_moments(
    batches: Iterable[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    """Compute the count, means and centred sums of products for each column pair a <= b.

    Entry [a, b] of each matrix describes column a over the rows where both a and b are present.
    Each mean is relative to its origin, which is one of the observed values. Blocks are merged with
    the pairwise update of Chan, Golub and LeVeque.
    """
    n, origin, mean, sum_squares, sum_products = (
        np.zeros((width, width)) for _ in range(5)
    )
    for batch in batches:
        values = np.column_stack(
            [column.to_numpy(zero_copy_only=False) for column in batch]
        )
        for (
            block_n,
            block_origin,
            block_mean,
            block_squares,
            block_products,
        ) in _block_moments(values):
            origin = np.where(n > 0, origin, block_origin)
            block_weight = block_n / np.maximum(n + block_n, 1)
            delta = (block_origin - origin) + (block_mean - mean)
            sum_squares += block_squares + delta * delta * n * block_weight
            sum_products += block_products + delta * delta.T * n * block_weight
            mean += delta * block_weight
            n += block_n
    a, b = (indices.astype(np.int32) for indices in np.nonzero(np.triu(n)))
    yield pa.record_batch(
        {
            "a": a,
            "b": b,
            "n": n[a, b],
            "origin_a": origin[a, b],
            "origin_b": origin[b, a],
            "mean_a": mean[a, b],
            "mean_b": mean[b, a],
            "saa": sum_squares[a, b],
            "sbb": sum_squares[b, a],
            "sab": sum_products[a, b],
        }
    )


def _block_moments(values: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the moments of each block of rows, shifted by a reference row from that block.

    The reference row has a value in every column that is populated in its block. Large ids
    therefore lose no precision, and a constant column has a variance of exactly 0. A batch with at
    least one complete row forms a single block.
    """
    while len(values):
        present = ~np.isnan(values)
        reference_index = present.sum(axis=1).argmax()
        in_block = ~present[:, ~present[reference_index]].any(axis=1)
        origin = np.nan_to_num(values[reference_index])
        mask = present[in_block].astype(np.float64)
        shifted = np.where(present[in_block], values[in_block] - origin, 0.0)

        n, sums = mask.T @ mask, shifted.T @ mask
        mean = sums / np.maximum(n, 1)
        sum_squares = (shifted * shifted).T @ mask - sums * mean
        yield n, origin[:, None], mean, sum_squares, shifted.T @ shifted - sums * mean.T
        values = values[~in_block]
