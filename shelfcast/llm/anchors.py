"""Split texts into snippets so that identical windows always fall in snippets with the same anchor.

A window's anchor is its minimizer: the smallest hash among its substrings of about half its length.
Adjacent windows usually share an anchor and are grouped into a single snippet.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from shelfcast.llm.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_offsets,
    sliding_uint64,
    mix64,
    concat_ranges,
)
from shelfcast.llm.packing import pack

# Maximum windows per snippet, so that per-window flags fit in a single integer bitmask.
MAX_WINDOWS = 32

_SLICE_BYTES = 2**15


class Snippets(NamedTuple):
    """Runs of consecutive windows, each with a start offset, window count and anchor."""

    starts: np.ndarray
    n_windows: np.ndarray
    anchors: np.ndarray

    def take(self, indexer: np.ndarray) -> "Snippets":
        return Snippets(*(column[indexer] for column in self))

    def cut(self, max_windows: np.ndarray | int) -> tuple["Snippets", np.ndarray]:
        """Split into snippets of at most `max_windows` windows; also return parent indices."""
        max_windows = np.broadcast_to(max_windows, self.starts.shape)
        n_parts = -(-self.n_windows // max_windows)
        parent = np.repeat(np.arange(len(n_parts)), n_parts)
        offsets = concat_ranges(0, n_parts) * max_windows[parent]
        n_windows = np.minimum(self.n_windows[parent] - offsets, max_windows[parent])
        return (
            Snippets(self.starts[parent] + offsets, n_windows, self.anchors[parent]),
            parent,
        )

    def strings(self, data: np.ndarray, length: int) -> pa.Array:
        """Return the bytes covered by each snippet, given a window size of `length` bytes."""
        max_size = length + MAX_WINDOWS - 1
        padded = np.concatenate([data, np.zeros(max_size, np.uint8)])
        sizes = self.n_windows + (length - 1)
        mask = np.tri(max_size + 1, max_size, -1, bool)[sizes]
        return pack(
            sliding_window_view(padded, max_size)[self.starts][mask],
            lengths_to_offsets(sizes),
        )


def build_anchored_snippets(
    data: np.ndarray, bounds: np.ndarray, length: int
) -> Snippets:
    """Group `length`-byte windows into ordered snippets, skipping windows that span texts."""
    run_starts = [np.empty(0, np.int64)]
    anchors = [np.empty(0, np.uint64)]
    for offset in range(0, len(data) - length + 1, _SLICE_BYTES):
        minimizers = _window_anchors(
            data[offset : offset + _SLICE_BYTES + length - 1], length
        )
        change_idx = np.flatnonzero(
            np.concatenate([[True], minimizers[1:] != minimizers[:-1]])
        )
        run_starts.append(offset + change_idx)
        anchors.append(minimizers[change_idx])
    run_starts = np.concatenate(run_starts)
    anchors = np.concatenate(anchors)
    window_ends = np.maximum(bounds[1:] - length + 1, bounds[:-1])
    split_points = np.sort(
        np.concatenate([run_starts, bounds, window_ends]), kind="stable"
    )
    starts = split_points[:-1]
    n_windows = np.diff(split_points)
    text_idx = np.searchsorted(bounds[:-1], starts, side="right") - 1
    valid_idx = np.flatnonzero((n_windows > 0) & (starts < window_ends[text_idx]))
    run_idx = np.searchsorted(run_starts, starts[valid_idx], side="right") - 1
    return Snippets(starts[valid_idx], n_windows[valid_idx], anchors[run_idx]).cut(
        MAX_WINDOWS
    )[0]


def _window_anchors(data: np.ndarray, length: int) -> np.ndarray:
    gram_bytes = 8 * max(1, length // 16)
    word_hashes = mix64(sliding_uint64(data).copy())
    n_grams = len(data) - gram_bytes + 1
    hashes = word_hashes[:n_grams]
    for offset in range(8, gram_bytes, 8):
        hashes = hashes * GOLDEN_RATIO_64 + word_hashes[offset : offset + n_grams]
    grams_covered = 1
    grams_per_window = length - gram_bytes + 1
    while grams_covered < grams_per_window:
        step = min(grams_covered, grams_per_window - grams_covered)
        hashes = np.minimum(hashes[:-step], hashes[step:])
        grams_covered += step
    return hashes
