"""Split batches of texts into words on ASCII whitespace."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfcast.llm.arrays import lengths_to_offsets, hash_spans, chunk_ranges
from shelfcast.llm.packing import ArrowColumn, flatten_bytes


class HashedWords(NamedTuple):
    """64-bit word hashes for a batch of texts, with each text's offsets into the hashes."""

    hashes: np.ndarray
    bounds: np.ndarray


def rebatch_by_bytes(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Slice batches so that each holds about `target_bytes` of `text`."""
    for batch in batches:
        lengths = pc.binary_length(batch["text"]).to_numpy()
        for start, end in chunk_ranges(lengths_to_offsets(lengths), target_bytes):
            yield batch.slice(start, end - start)


def newline_terminated_bytes(texts: ArrowColumn) -> tuple[np.ndarray, np.ndarray]:
    """Like `flatten_bytes`, but append a newline to each text so no word spans two texts."""
    return flatten_bytes(
        pc.binary_join_element_wise(texts.cast(pa.binary()), b"", b"\n")
    )


def word_spans(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start offset and length of each word. `data` must end with whitespace."""
    is_space = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
    edges = np.flatnonzero(np.diff(is_space, prepend=True))
    return edges[0::2].copy(), edges[1::2] - edges[0::2]


def hash_words(texts: ArrowColumn) -> HashedWords:
    data, offsets = newline_terminated_bytes(texts)
    starts, lengths = word_spans(data)
    return HashedWords(
        hash_spans(data, starts, lengths), np.searchsorted(starts, offsets)
    )


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of words and each text's offsets into it."""
    split = pc.ascii_split_whitespace(texts)
    tokens = split.flatten()
    is_word = pc.binary_length(tokens).to_numpy() > 0
    return tokens.filter(is_word), lengths_to_offsets(is_word)[split.offsets.to_numpy()]
