"""Encoding batches of texts with a `tokenizers` tokenizer, inside a task."""

from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from shelfcast.llm.arrays import (
    lengths_to_offsets,
    first_occurrence_indices,
    hash_spans,
    chunk_ranges,
    concat_ranges,
)
from shelfcast.llm.packing import pack
from shelfcast.llm.words import newline_terminated_bytes, word_spans

# The tokenizer holds far more per token than its id, so it is given this much text at a time.
_BYTES_PER_CALL = 2**13
_WORDS_PER_TEXT = 64
# A worker that remembers more words than this forgets the later half, which holds the rarer ones.
_MAX_CACHED_WORDS = 2**20
_SEPARATOR = "^"
# In UTF-8, no combining mark begins with a byte below this.
_FIRST_COMBINING_BYTE = 0xCC
_PROBE_TEXT = " Two  Words,\tit's\n12\r\ncafé !\x0b\x0c? The end. No..."


def encode_texts(tokenizer: Tokenizer, texts: pa.Array) -> pa.ListArray:
    """The ids of each whole text, without added special tokens."""
    lengths, ids = [], [np.empty(0, np.int32)]
    for first, end in chunk_ranges(
        lengths_to_offsets(pc.binary_length(texts).to_numpy()), _BYTES_PER_CALL
    ):
        some = texts[first:end].to_pylist()
        found = [
            each.ids
            for each in tokenizer.encode_batch_fast(some, add_special_tokens=False)
        ]
        lengths.extend(map(len, found))
        ids.append(np.fromiter(chain.from_iterable(found), np.int32))
    return pa.ListArray.from_arrays(
        lengths_to_offsets(np.array(lengths, np.int64)), np.concatenate(ids)
    )


def supports_word_encoding(tokenizer: Tokenizer) -> bool:
    """Whether a `WordEncoder` gives a trial text the ids that the tokenizer gives it."""
    trial = pa.array([_PROBE_TEXT])
    return WordEncoder(tokenizer)(trial) == encode_texts(tokenizer, trial)


class WordEncoder:
    """Gives the ids of `encode_texts` many times faster, by encoding each word only once.

    The tokenizer must ignore case and the spacing between words, and split off punctuation.
    """

    def __init__(self, tokenizer: Tokenizer, capacity: int = _MAX_CACHED_WORDS) -> None:
        self._tokenizer = tokenizer
        self._capacity = capacity
        self._hashes = np.empty(0, np.uint64)
        self._ids = pa.array([], pa.list_(pa.int32()))

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        if len(self._hashes) > self._capacity:
            half = self._capacity // 2
            self._hashes, self._ids = self._hashes[:half], self._ids[:half]
        data, bounds = newline_terminated_bytes(texts)
        data, starts, lengths = _normalize_words(data)
        n_known = len(self._hashes)
        hashes = np.concatenate([self._hashes, hash_spans(data, starts, lengths)])
        codes, self._hashes = pd.factorize(hashes)
        new = first_occurrence_indices(codes)[n_known:] - n_known
        words = pack(
            data[concat_ranges(starts[new], lengths[new])],
            lengths_to_offsets(lengths[new]),
        )
        self._ids = pa.concat_arrays(
            [self._ids, self._encode_words(words.cast(pa.string()))]
        )
        by_word = self._ids.take(codes[n_known:])
        text_bounds = by_word.offsets.take(np.searchsorted(starts, bounds))
        return pa.ListArray.from_arrays(text_bounds, by_word.values)

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode many words to a text, which is faster, and part them again at a separator."""
        is_alone = pc.match_substring(words, _SEPARATOR).to_numpy(zero_copy_only=False)
        plain = words.filter(~is_alone)
        groups = np.append(np.arange(0, len(plain), _WORDS_PER_TEXT), len(plain))
        ended = pc.binary_join_element_wise(plain, _SEPARATOR, " ")
        texts = pc.binary_join(pa.ListArray.from_arrays(groups, ended), " ")
        ids = encode_texts(self._tokenizer, texts).values.to_numpy()
        separator = self._tokenizer.encode(_SEPARATOR, add_special_tokens=False).ids
        ends = np.flatnonzero(np.isin(ids, separator))
        if len(separator) != 1 or len(ends) != len(plain):
            return encode_texts(self._tokenizer, words)
        bounds = np.append(0, ends - np.arange(len(ends)))
        parted = pa.ListArray.from_arrays(bounds, np.delete(ids, ends))
        alone = encode_texts(self._tokenizer, words.filter(is_alone))
        places = (
            np.where(is_alone, len(plain) + np.cumsum(is_alone), np.cumsum(~is_alone))
            - 1
        )
        return pa.concat_arrays([parted, alone]).take(places)


def _normalize_words(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bytes and word spans without capital initials, and with closing stops and commas apart.

    This nearly halves the number of different words.
    """
    starts, lengths = word_spans(data)
    data = data.copy()
    capitals = starts[(data[starts] >= ord("A")) & (data[starts] <= ord("Z"))]
    data[capitals[data[capitals + 1] < _FIRST_COMBINING_BYTE]] += ord("a") - ord("A")
    last = starts + lengths - 1
    closed = np.flatnonzero((data[last] == ord(".")) | (data[last] == ord(",")))
    before = data[last[closed] - 1]
    closed = closed[(before >= ord("a")) & (before <= ord("z"))]
    lengths[closed] -= 1
    return (
        data,
        np.insert(starts, closed + 1, last[closed]),
        np.insert(lengths, closed + 1, 1),
    )
