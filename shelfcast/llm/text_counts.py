"""Exact word, character and repetition counts for each text in a batch."""

import unicodedata
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from shelfcast.llm.arrays import (
    lengths_to_offsets,
    first_occurrence_indices,
    segment_ids,
    sums,
)
from shelfcast.llm.packing import flatten_bytes
from shelfcast.llm.words import split_words

CHARACTER_CLASSES = (
    *("ascii_lower", "ascii_upper", "other_lower", "other_upper", "uncased", "digit"),
    *("space", "punctuation", "markup", "other"),
)
# Characters that are frequent in markup and spam, and rare in prose.
MARKUP_CHARS = "#*$%&|<>"

# Character classes by the first letter of the Unicode category.
_CLASS_BY_CATEGORY = {"L": "uncased", "M": "uncased", "N": "digit", "P": "punctuation"}
_WINDOW_WORDS = 3


class EncodedWords(NamedTuple):
    """Words encoded as indices into the batch's `dictionary`, with per-text offsets in `bounds`."""

    codes: np.ndarray
    dictionary: pa.Array
    bounds: np.ndarray


def dictionary_encode_words(texts: pa.Array) -> EncodedWords:
    words, bounds = split_words(texts)
    encoded = pc.dictionary_encode(words)
    return EncodedWords(
        encoded.indices.to_numpy().astype(np.int64), encoded.dictionary, bounds
    )


def character_class(character: str) -> str:
    category = unicodedata.category(character)
    if category in ("Ll", "Lu"):
        script = "ascii" if character.isascii() else "other"
        return f"{script}_lower" if category == "Ll" else f"{script}_upper"
    if character in MARKUP_CHARS:
        return "markup"
    return (
        "space" if character.isspace() else _CLASS_BY_CATEGORY.get(category[0], "other")
    )


def count_character_classes(texts: pa.Array) -> np.ndarray:
    """Count the code points in each of `CHARACTER_CLASSES` per text."""
    code_points = np.frombuffer(
        str(flatten_bytes(texts)[0].data, "utf-8").encode("utf-32-le"), "<u4"
    )
    alphabet = [*range(128), *np.unique(code_points[code_points > 127]).tolist()]
    classes = np.zeros(alphabet[-1] + 1, np.uint8)
    classes[alphabet] = [
        CHARACTER_CLASSES.index(character_class(chr(code))) for code in alphabet
    ]
    bounds = lengths_to_offsets(pc.utf8_length(texts).to_numpy())
    return histograms(classes[code_points], bounds, len(CHARACTER_CLASSES))


def histograms(bins: np.ndarray, bounds: np.ndarray, n_bins: int) -> np.ndarray:
    """Count the occurrences of each bin index per segment."""
    n_rows = len(bounds) - 1
    cells = np.repeat(np.arange(n_rows) * n_bins, np.diff(bounds))
    cells += bins
    return np.bincount(cells, minlength=n_rows * n_bins).reshape(n_rows, n_bins)


def count_word_characters(words: EncodedWords) -> np.ndarray:
    """Count the code points in each text's words."""
    lengths = pc.utf8_length(words.dictionary).to_numpy().astype(np.int64)
    return sums(lengths[words.codes], words.bounds)


def count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    """Count the non-blank lines in each text that duplicate an earlier line of that text."""
    line_lists = pc.split_pattern(texts, "\n")
    lines = line_lists.flatten()
    bounds = line_lists.offsets.to_numpy()
    codes = pc.dictionary_encode(lines).indices.to_numpy()
    is_duplicate = pc.binary_length(pc.ascii_trim_whitespace(lines)).to_numpy() > 0
    is_duplicate[
        first_occurrence_indices(
            pd.factorize(segment_ids(bounds) * len(lines) + codes)[0]
        )
    ] = False
    return sums(is_duplicate, bounds)


def count_repeated_words(words: EncodedWords) -> np.ndarray:
    """Count the words in each text that are covered by a trigram repeated within that text."""
    text_ids = segment_ids(words.bounds)
    starts = np.flatnonzero(
        text_ids[: 1 - _WINDOW_WORDS] == text_ids[_WINDOW_WORDS - 1 :]
    )
    ngram_ids = text_ids[starts]
    # Extend the n-grams one word at a time, pruning those that occur only once.
    for step in range(_WINDOW_WORDS):
        ngram_ids = pd.factorize(
            ngram_ids * len(words.dictionary) + words.codes[starts + step]
        )[0]
        repeated = np.flatnonzero(np.bincount(ngram_ids)[ngram_ids] > 1)
        starts = starts[repeated]
        ngram_ids = ngram_ids[repeated]
    is_covered = np.zeros(len(text_ids), bool)
    is_covered[starts[:, None] + np.arange(_WINDOW_WORDS)] = True
    return sums(is_covered, words.bounds)
