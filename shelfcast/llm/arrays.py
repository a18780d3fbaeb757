"""NumPy helpers for ragged arrays: many short segments stored in one flat array.

`bounds` always holds the `n + 1` offsets: segment `i` is `values[bounds[i]:bounds[i + 1]]`.
"""

from itertools import pairwise

import numpy as np

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_2 = np.uint64(0x94D049BB133111EB)

_BYTE_MASKS = np.array([2 ** (8 * n) - 1 for n in range(9)], np.uint64)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    bounds = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=bounds[1:])
    return bounds


def segment_ids(bounds: np.ndarray) -> np.ndarray:
    """Return the segment index of each value."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `arange(start, start + length)` for each start and length."""
    bounds = lengths_to_offsets(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive rows that are equal in all columns."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


def sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum each segment. Empty segments sum to 0."""
    totals = np.zeros(
        len(bounds) - 1, np.int64 if values.dtype == bool else values.dtype
    )
    non_empty_idx = np.flatnonzero(np.diff(bounds))
    totals[non_empty_idx] = np.add.reduceat(
        values, bounds[non_empty_idx], dtype=totals.dtype
    )
    return totals


def first_occurrence_indices(codes: np.ndarray) -> np.ndarray:
    """Return the first index of each code. Codes must be numbered in order of appearance."""
    return run_offsets(np.maximum.accumulate(codes))[:-1]


def chunk_ranges(bounds: np.ndarray, chunk_size: int) -> list[tuple[int, int]]:
    """Group whole segments into index ranges of about `chunk_size` values each."""
    return list(pairwise(run_offsets(bounds[:-1] // chunk_size).tolist()))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective 64-bit mixer with full avalanche."""
    values = values.view(np.uint64)
    values = values ^ (values >> 30)
    values *= _MIX_1
    values ^= values >> 27
    values *= _MIX_2
    values ^= values >> 31
    return values


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the zero-padded little-endian uint64 at every byte offset, including `len(data)`."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash over all bytes of each span."""
    words = sliding_uint64(data)
    hashes = mix64(words[starts] & _BYTE_MASKS[np.minimum(lengths, 8)])
    long_spans = np.flatnonzero(lengths > 8)
    n_tail_words = (lengths[long_spans] - 1) // 8
    span = np.repeat(long_spans, n_tail_words)
    offset = 8 * concat_ranges(1, n_tail_words)
    tail_words = (
        words[starts[span] + offset]
        & _BYTE_MASKS[np.minimum(lengths[span] - offset, 8)]
    )
    hashes[long_spans] += sums(
        mix64(tail_words + offset.view(np.uint64) * GOLDEN_RATIO_64),
        lengths_to_offsets(n_tail_words),
    )
    hashes += lengths.astype(np.uint64) * GOLDEN_RATIO_64
    return hashes
