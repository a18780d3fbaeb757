"""Task-local suffix sorting by bucket-pointer refinement (Schuermann and Stoye, 2007)."""

import numpy as np

from shelfcast.llm.arrays import sliding_uint64, chunk_ranges, run_offsets

# Bytes in an initial q-gram. The eighth byte of its sort key stores its actual length.
_QGRAM_BYTES = 7
# Buckets are refined in batches of about this many suffixes.
_SUFFIXES_PER_BATCH = 2**14


def build_suffix_array(data: np.ndarray, depth: int | None = None) -> np.ndarray:
    """Return the start offsets of all suffixes, sorted by at least their first `depth` bytes.

    Suffixes are first bucketed by their leading q-gram, and each gets a pointer to the end of its
    bucket. A bucket whose suffixes share a prefix of `offset` bytes is then sorted by the pointers
    `offset` bytes ahead, and split. Pointers are updated in place, so later batches benefit from
    the buckets already refined by earlier ones.
    """
    n = len(data)
    order = np.arange(n)
    pointers = np.zeros(n + 1, np.int64)

    def split_buckets(slots: np.ndarray, keys: np.ndarray) -> np.ndarray:
        """Sort the suffixes in these slots, and return the slots that still share a bucket."""
        key_order = np.argsort(keys)
        order[slots] = suffixes = order[slots][key_order]
        bounds = run_offsets(keys[key_order])
        sizes = np.diff(bounds)
        pointers[suffixes] = np.repeat(slots[bounds[1:] - 1] + 1, sizes)
        return slots[np.repeat(sizes > 1, sizes)]

    def refine_buckets(slots: np.ndarray, offset: int) -> None:
        if len(slots) == 0 or offset >= (depth or n):
            return
        bucket_bounds = run_offsets(pointers[order[slots]])
        unresolved = []
        for start, end in chunk_ranges(bucket_bounds, _SUFFIXES_PER_BATCH):
            batch = slots[bucket_bounds[start] : bucket_bounds[end]]
            suffixes = order[batch]
            keys = pointers[suffixes] * (n + 1) + pointers[suffixes + offset]
            unresolved.append(split_buckets(batch, keys))
        refine_buckets(np.concatenate(unresolved), 2 * offset)

    q_grams = sliding_uint64(data)[:n].byteswap() >> 8 << 8
    q_grams |= np.minimum(n - order, _QGRAM_BYTES).view(np.uint64)
    refine_buckets(split_buckets(np.arange(n), q_grams), _QGRAM_BYTES)
    return order


def min_owner_per_window(
    data: np.ndarray, starts: np.ndarray, owners: np.ndarray, length: int
) -> np.ndarray:
    """For each window of `length` bytes (at least 8), return the minimum owner of equal windows.

    Equal windows are adjacent in the suffix array, so comparing neighbours finds the group bounds.
    """
    window_by_offset = np.full(len(data), -1)
    window_by_offset[starts] = np.arange(len(starts))
    windows = window_by_offset[build_suffix_array(data, length)]
    windows = windows[windows >= 0]
    chunks = sliding_uint64(data)
    offsets = starts[windows]
    bounds = run_offsets(
        *(chunks[offsets + min(step, length - 8)] for step in range(0, length, 8))
    )
    minima = np.empty_like(owners)
    minima[windows] = np.repeat(
        np.minimum.reduceat(owners[windows], bounds[:-1]), np.diff(bounds)
    )
    return minima
