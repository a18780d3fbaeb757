"""Quality rules that compare each document's histograms with those of its language.

A language's profile has two histograms: of character classes, and of its most common words with
one more bin for all other words. Prose lies near both. Markup, tables, shouting and keyword lists
do not, and the Jensen-Shannon distance says how far off they are.
"""

import json
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.llm.arrays import lengths_to_offsets, concat_ranges
from shelfcast.llm.corpus import select_texts
from shelfcast.llm.scratch import stored
from shelfcast.llm.text_counts import (
    CHARACTER_CLASSES,
    EncodedWords,
    count_character_classes,
    dictionary_encode_words,
    count_duplicate_lines,
    histograms,
    count_repeated_words,
    count_word_characters,
)
from shelfcast.llm.words import rebatch_by_bytes, split_words
from shelfcast.operators.lookups import Lookup, attach
from shelfcast.runtime import ensure_parallelism

_COUNTED_BYTES, _MEASURED_BYTES = 8 * 2**20, 2**19
_METRICS_SCHEMA = (
    "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
    "n_repeat_words long, character_distance double, word_distance double"
)


@dataclass(frozen=True)
class DivergenceRules:
    """When a document goes.

    It fails the base rules with fewer than `min_words` words, too few for a histogram, or with
    more than `max_repeat_percent` of them in repeated three-word windows. Otherwise it goes if a
    distance passes its limit. Short texts stray further by chance, so each squared limit is
    raised by `noise_allowance` times the divergence that sampling alone is expected to give.

    A profile lists `common_words` words, and is used only if it rests on `min_profile_words`.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_character_distance: float = 0.25
    max_word_distance: float = 0.35
    noise_allowance: float = 2.0
    common_words: int = 32
    min_profile_words: int = 1000


def jensen_shannon_distance(counts: np.ndarray, expected: np.ndarray) -> np.ndarray:
    """From each row of `counts` to `expected`: 0 if in proportion, 1 if disjoint, NaN if empty."""
    with np.errstate(invalid="ignore", divide="ignore"):
        own = counts / counts.sum(axis=1, keepdims=True)
        other = expected / expected.sum()
        middle = (own + other) / 2
        terms = sum(
            np.where(side == 0, 0, side * np.log2(side / middle))
            for side in (own, other)
        )
    return np.sqrt(np.clip(terms.sum(axis=1) / 2, 0, 1))


def build_language_profiles(
    docs: DataFrame, rules: DivergenceRules = DivergenceRules()
) -> DataFrame:
    """Each `lang` with enough text and its `profile` as JSON, counted over all of `docs`.

    The profile maps `classes` and `words` to their counts, and gives the `total` of all words.
    Words are compared with A-Z in lower case, and equally common ones rank in byte order.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches, _COUNTED_BYTES):
            for lang in batch["lang"].unique():
                yield from _count_language_features(
                    lang, batch.filter(pc.equal(batch["lang"], lang))
                )

    most_common = Window.partitionBy("lang", "kind").orderBy(F.desc("n"), "item")
    entries = F.array_sort(F.collect_list(F.struct("item", "n")))
    parts = F.map_from_entries(
        F.array_sort(F.collect_list(F.struct("kind", "entries")))
    )
    return (
        _select_texts_with_language(docs)
        .select("lang", "text")
        .mapInArrow(count, "lang string, kind string, item string, n long")
        .groupBy("lang", "kind", "item")
        .agg(F.sum("n").alias("n"))
        .withColumn("rank", F.row_number().over(most_common))
        # A plain limit on the rank is applied by every task before the shuffle.
        .where(F.col("rank") <= max(rules.common_words, len(CHARACTER_CLASSES)))
        .where((F.col("kind") != "words") | (F.col("rank") <= rules.common_words))
        .groupBy("lang", "kind")
        .agg(entries.alias("entries"))
        .groupBy("lang")
        .agg(
            F.transform_values(parts, lambda _, part: F.map_from_entries(part)).alias(
                "parts"
            )
        )
        .where(F.col("parts")["total"]["words"] >= max(rules.min_profile_words, 1))
        .select("lang", F.to_json("parts").alias("profile"))
    )


def apply_divergence_rules(
    docs: DataFrame,
    rules: DivergenceRules = DivergenceRules(),
    profiles: DataFrame | None = None,
) -> DataFrame:
    """One row per row of `docs` with its measures, `base_failed` and the verdict `kept`.

    The measures are `n_words`, `word_chars` (code points in words), `n_symbols` (of `#*$%&|<>`),
    `n_dup_lines`, `n_repeat_words`, `character_distance` and `word_distance`. `profiles` are
    those of `docs` itself unless given; take them from trusted text where junk may dominate.

    A distance that cannot be measured is null and rejects nothing: for an empty text, and for a
    language without a profile. Documents with a null or empty `lang` may be in any language, so
    only their characters are compared. Repeated rows count in the profile each time. Rows without a
    `doc_id` are left out, long texts are read whole, other columns may have any name, and an empty
    table gives an empty result.
    """
    profiles = stored(
        build_language_profiles(docs, rules) if profiles is None else profiles
    )
    profiled = attach(
        _select_texts_with_language(docs),
        Lookup.stored(profiles, ["lang"]),
        spread_by=["doc_id"],
    )

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(_compute_metrics, rebatch_by_bytes(batches, _MEASURED_BYTES))

    def strays(distance: str, limit: float, n_bins: int, n_observed: str) -> Column:
        by_chance = (n_bins - 1) / (
            8 * np.log(2).item() * F.greatest(n_observed, F.lit(1))
        )
        allowed = F.sqrt(limit**2 + rules.noise_allowance * by_chance)
        return F.coalesce(F.col(distance) > allowed, F.lit(False))

    n_words = F.col("n_words")
    repeats = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * n_words
    base_failed = (n_words < rules.min_words) | repeats
    diverges = strays(
        "character_distance",
        rules.max_character_distance,
        len(CHARACTER_CLASSES),
        "word_chars",
    ) | strays(
        "word_distance", rules.max_word_distance, rules.common_words + 1, "n_words"
    )
    measured = profiled.mapInArrow(measure, _METRICS_SCHEMA)
    return measured.withColumns(
        {"base_failed": base_failed, "kept": ~base_failed & ~diverges}
    )


def _select_texts_with_language(docs: DataFrame) -> DataFrame:
    texts = select_texts(
        docs, F.coalesce(F.col("lang").cast("string"), F.lit("")).alias("lang")
    )
    return ensure_parallelism(texts, "doc_id").withColumn(
        "text", F.make_valid_utf8("text")
    )


def _count_language_features(
    lang: pa.Scalar, batch: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    words, _ = split_words(pc.ascii_lower(batch["text"]))
    classes = (
        count_character_classes(some["text"])
        for some in rebatch_by_bytes([batch], _MEASURED_BYTES)
    )
    counted = {
        "words": pc.value_counts(words).flatten(),
        "classes": (CHARACTER_CLASSES, sum(counts.sum(axis=0) for counts in classes)),
        "total": (["words"], [len(words)]),
    }
    for kind, (items, counts) in counted.items():
        labels = {
            "lang": pa.repeat(lang, len(items)),
            "kind": pa.repeat(kind, len(items)),
        }
        yield pa.record_batch(labels | {"item": items, "n": counts})


def _compute_metrics(batch: pa.RecordBatch) -> pa.RecordBatch:
    words = dictionary_encode_words(batch["text"])
    classes = count_character_classes(batch["text"])
    character_distance, word_distance = np.full((2, len(batch)), np.nan)
    for encoded in batch["profile"].unique().drop_null():
        rows = pc.indices_nonzero(pc.equal(batch["profile"], encoded)).to_numpy()
        profile = json.loads(encoded.as_py())
        expected = np.array([profile["classes"][name] for name in CHARACTER_CLASSES])
        character_distance[rows] = jensen_shannon_distance(classes[rows], expected)
        word_distance[rows] = _word_distance(words, rows, profile)
    word_distance[pc.binary_length(batch["lang"]).to_numpy() == 0] = np.nan
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "n_words": np.diff(words.bounds),
            "word_chars": count_word_characters(words),
            "n_symbols": classes[:, CHARACTER_CLASSES.index("markup")],
            "n_dup_lines": count_duplicate_lines(batch["text"]),
            "n_repeat_words": count_repeated_words(words),
            "character_distance": pa.array(character_distance, from_pandas=True),
            "word_distance": pa.array(word_distance, from_pandas=True),
        }
    )


def _word_distance(words: EncodedWords, rows: np.ndarray, profile: dict) -> np.ndarray:
    common = profile["words"]
    expected = np.array(
        [*common.values(), profile["total"]["words"] - sum(common.values())]
    )
    listed = pc.index_in(pc.ascii_lower(words.dictionary), pa.array(list(common)))
    bins = listed.fill_null(len(common)).to_numpy()
    lengths = np.diff(words.bounds)[rows]
    own = bins[words.codes[concat_ranges(words.bounds[rows], lengths)]]
    return jensen_shannon_distance(
        histograms(own, lengths_to_offsets(lengths), len(expected)), expected
    )
