"""Task-local line normalisation, SimHash fingerprinting and join key generation.

A fingerprint has 64 one-byte blocks and uses a sparse projection: a word votes only in the block
selected by its hash. If every word voted on every bit, changing one word in twenty would flip a
tenth of the bits, spread across the fingerprint. Here a changed word affects at most two blocks.
"""

import string
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from shelfcast.llm.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_offsets,
    first_occurrence_indices,
    hash_spans,
    mix64,
    segment_ids,
    concat_ranges,
    run_offsets,
    sums,
)
from shelfcast.llm.words import newline_terminated_bytes, word_spans

# Map digits to zeros and ASCII punctuation to spaces.
_NORMALISATION_TABLE = bytes.maketrans(
    (string.digits + string.punctuation).encode(),
    b"0" * len(string.digits) + b" " * len(string.punctuation),
)
N_BLOCKS = 64
# Bits per block set by majority vote. The remaining high bit marks the block as non-empty.
_VOTED_BITS = 7
# One key starts in each group of this many blocks.
_KEY_STRIDE = 4
MAX_KEYS = N_BLOCKS // _KEY_STRIDE
# Fingerprints per batch, sized so that their blocks fit in the CPU cache.
_SETS_PER_BATCH = 1024


class LineFingerprints(NamedTuple):
    """Fingerprints of the lines that contain a word, located by `text` index and line `number`.

    `key` is the hash of the normalised line, and `length` is its size in bytes.
    """

    text: np.ndarray
    number: np.ndarray
    key: np.ndarray
    length: np.ndarray
    fingerprint: np.ndarray


def normalise_lines(lines: pa.Array) -> list[bytes]:
    """Lowercase lines, map digits to zeros and collapse punctuation and whitespace to one space."""
    lowered = pc.utf8_lower(lines).cast(pa.binary()).to_pylist()
    return [b" ".join(line.translate(_NORMALISATION_TABLE).split()) for line in lowered]


def fingerprint_lines(texts: pa.Array) -> LineFingerprints:
    """Hash each line, normalised as in `normalise_lines`, and fingerprint its distinct words."""
    data, text_bounds = newline_terminated_bytes(pc.utf8_lower(texts))
    data = np.frombuffer(data.tobytes().translate(_NORMALISATION_TABLE), np.uint8)
    starts, lengths = word_spans(data)
    line_ends = np.flatnonzero(data == ord("\n"))
    n_words = np.diff(np.searchsorted(starts, line_ends), prepend=0)
    lines = np.flatnonzero(n_words)
    n_words = n_words[lines]
    first_lines = np.searchsorted(line_ends, text_bounds)
    text_ids = segment_ids(first_lines)[lines]
    bounds = lengths_to_offsets(n_words)

    hashes = hash_spans(data, starts, lengths)
    keys = sums(
        mix64(hashes + concat_ranges(0, n_words).view(np.uint64) * GOLDEN_RATIO_64),
        bounds,
    )
    distinct = first_occurrence_indices(
        pd.factorize(hashes + np.repeat(mix64(lines), n_words))[0]
    )
    fingerprints = simhash(hashes[distinct], np.searchsorted(distinct, bounds))
    line_lengths = sums(lengths, bounds) + n_words - 1
    line_numbers = lines - first_lines[text_ids]
    return LineFingerprints(
        text_ids, line_numbers, keys.view(np.int64), line_lengths, fingerprints
    )


def simhash(features: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Compute one row of blocks per set of 64-bit hashes, by bitwise majority vote in each block.

    The lowest bits of a hash are its votes, and the next bits select its block.
    """
    fingerprints = np.empty((len(bounds) - 1, N_BLOCKS), np.uint8)
    for start in range(0, len(fingerprints), _SETS_PER_BATCH):
        offsets = bounds[start : start + _SETS_PER_BATCH + 1]
        votes = features[offsets[0] : offsets[-1]].astype(np.uint16)
        n_cells = (len(offsets) - 1) * N_BLOCKS
        cells = segment_ids(offsets) * N_BLOCKS + (votes >> _VOTED_BITS) % N_BLOCKS
        threshold = np.bincount(cells, minlength=n_cells) / 2
        blocks = (threshold > 0).view(np.uint8) << _VOTED_BITS
        for bit in range(_VOTED_BITS):
            blocks |= (np.bincount(cells, votes >> bit & 1, n_cells) > threshold).view(
                np.uint8
            ) << bit
        fingerprints[start : start + _SETS_PER_BATCH] = blocks.reshape(-1, N_BLOCKS)
    return fingerprints


def pigeonhole_keys(
    fingerprints: np.ndarray, key_blocks: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return up to `MAX_KEYS` distinct join keys per fingerprint, and their offsets.

    Each key hashes a run of `key_blocks` non-empty blocks, wrapping around at the end. Empty blocks
    are skipped because they do not distinguish lines. A few changed blocks cannot affect every run,
    so at least one key still matches. A fingerprint with at most `key_blocks` non-empty blocks gets
    a single key covering all of them.
    """
    batches = np.split(
        fingerprints, range(_SETS_PER_BATCH, len(fingerprints), _SETS_PER_BATCH)
    )
    keys, counts = zip(*(_hash_block_runs(batch, key_blocks) for batch in batches))
    return np.concatenate(keys), lengths_to_offsets(np.concatenate(counts))


def _hash_block_runs(
    fingerprints: np.ndarray, key_blocks: int
) -> tuple[np.ndarray, np.ndarray]:
    cells = np.flatnonzero(fingerprints > 0)
    bounds = np.searchsorted(cells, N_BLOCKS * np.arange(len(fingerprints) + 1))
    starts = run_offsets(cells // _KEY_STRIDE)[:-1]
    line_ids = cells[starts] // N_BLOCKS
    is_distinct = (np.diff(bounds)[line_ids] > key_blocks) | (
        starts == bounds[line_ids]
    )
    starts = starts[is_distinct]
    line_ids = line_ids[is_distinct]

    cumsum = np.zeros(len(cells) + 1, np.uint64)
    np.cumsum(
        mix64(cells % N_BLOCKS << 8 | fingerprints.ravel()[cells]), out=cumsum[1:]
    )
    lower = bounds[line_ids]
    upper = bounds[line_ids + 1]
    ends = starts + np.minimum(key_blocks, upper - lower)
    n_wrapped = np.maximum(ends - upper, 0)
    keys = (
        cumsum[ends - n_wrapped]
        - cumsum[starts]
        + cumsum[lower + n_wrapped]
        - cumsum[lower]
    )
    return keys, np.diff(np.searchsorted(starts, bounds))
