import math
from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfcast.llm import text_counts
from shelfcast.llm.divergence import (
    apply_divergence_rules,
    jensen_shannon_distance,
    build_language_profiles,
)
from shelfcast.llm.jobs import divergence_rules, perplexity_filter
from shelfcast.llm.quality_classifier import (
    QualitySettings,
    classify_quality,
    filter_by_quality,
    select_trusted_ids,
)
from shelfcast.runtime import create_local_df
from tests.comparing import collect_sorted_rows
from tests.llm.made_up import (
    documents,
    make_document_rows,
    make_edge_case_rows,
    generate_text,
    words_of,
)


def base_counts(text):
    words = words_of(text)
    lines = [line for line in text.split("\n") if words_of(line)]
    trigrams = [tuple(words[start : start + 3]) for start in range(len(words) - 2)]
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def distance(counts, reference):
    if not counts:
        return None
    probabilities = [
        (counts[key] / counts.total(), reference[key] / reference.total())
        for key in counts | reference
    ]
    kl_sum = sum(
        p * math.log2(2 * p / sum(pair)) for pair in probabilities for p in pair if p
    )
    return pytest.approx(math.sqrt(kl_sum / 2), abs=1e-7)


def make_bilingual_corpus():
    """Return rows of clean text (IDs below 200) followed by synthetically corrupted text."""
    rows = [
        (seed, generate_text(seed, 150, lang), lang, "web")
        for seed, lang in enumerate(["xa", "xb"] * 100)
    ]
    corrupted = [
        generate_text(300, 150).replace(" ", filler) for filler in ("$$$ ", " | ")
    ]
    corrupted += [
        generate_text(301, 150).upper(),
        " ".join(f"{word} " * 15 for word in generate_text(302, 10).split()),
    ]
    return rows + make_document_rows(corrupted, first_id=200)


@settings(deadline=None)
@given(st.lists(st.text("aaé😀#    \n\n\r", max_size=60), min_size=1, max_size=4))
def test_base_counts_match_reference_implementation(texts):
    column = pa.array(["before", *texts])[1:]
    words = text_counts.dictionary_encode_words(column)
    actual = (
        np.diff(words.bounds),
        text_counts.count_word_characters(words),
        text_counts.count_character_classes(column)[
            :, text_counts.CHARACTER_CLASSES.index("markup")
        ],
        text_counts.count_duplicate_lines(column),
        text_counts.count_repeated_words(words),
    )
    assert list(zip(*actual)) == list(map(base_counts, texts))


def test_jensen_shannon_distance_ranges_from_zero_to_one():
    actual = jensen_shannon_distance(
        np.array([[2, 2, 0], [0, 0, 5], [0, 0, 0]]), np.array([1, 1, 0])
    )
    np.testing.assert_allclose(actual, [0, 1, np.nan])


def test_distances_and_counts_match_brute_force_on_edge_cases(spark, in_small_pieces):
    rows = (
        make_bilingual_corpus()
        + make_edge_case_rows()
        + [(500, generate_text(500, 1500), None, "web")]
    )
    valid_rows = [
        (doc_id, text or "", lang)
        for doc_id, text, lang, _ in rows
        if doc_id is not None
    ]
    class_profiles, word_profiles = (
        {lang: Counter() for *_, lang in valid_rows} for _ in range(2)
    )

    def build_histograms(text):
        lowered = (word.encode().lower() for word in words_of(text))
        return Counter(map(text_counts.character_class, text)), Counter(lowered)

    for _, text, lang in valid_rows:
        for profile, histogram in zip(
            (class_profiles[lang], word_profiles[lang]), build_histograms(text)
        ):
            profile.update(histogram)
    top_words = {
        lang: sorted(counts, key=lambda w: (-counts[w], w))[:32]
        for lang, counts in word_profiles.items()
    }

    def bin_word_counts(counts, lang):
        top_counts = Counter({word: counts[word] for word in top_words[lang]})
        return top_counts + Counter({None: counts.total() - top_counts.total()})

    expected = []
    for doc_id, text, lang in valid_rows:
        class_counts, word_counts = build_histograms(text)
        word_distance = lang and distance(
            bin_word_counts(word_counts, lang),
            bin_word_counts(word_profiles[lang], lang),
        )
        expected.append(
            (
                doc_id,
                *base_counts(text),
                distance(class_counts, class_profiles[lang]),
                word_distance,
            )
        )
    actual_df = apply_divergence_rules(documents(spark, rows)).drop(
        "base_failed", "kept"
    )
    assert collect_sorted_rows(actual_df) == sorted(expected, key=lambda row: row[:2])


def test_rules_keep_clean_text_and_reject_corrupted_short_and_wrong_language_text(
    spark,
):
    invalid_texts = [generate_text(400, 49), generate_text(401, 300, "xb"), None]
    rows = (
        make_bilingual_corpus()
        + make_document_rows(invalid_texts, first_id=400)
        + [(-1, generate_text(1, 50), "rare", None)]
    )
    profiles = build_language_profiles(documents(spark, make_bilingual_corpus()[:200]))
    results = apply_divergence_rules(
        documents(spark, rows), profiles=profiles
    ).collect()
    assert {row.doc_id for row in results if row.kept} == set(range(-1, 200))
    # In document 201, any word that occurs twice forms a repeated trigram with the "|" on each side.
    assert {row.doc_id for row in results if row.base_failed} == {201, 203, 400, 402}


def test_id_is_trusted_only_if_all_its_labels_pass(spark):
    labels = [
        (1, 1, 0),
        (1, 1, 0),
        (2, 1, None),
        (3, None, 0),
        (4, 1, 1),
        (5, 1, 0),
        (5, 0, 0),
    ]
    labels_df = create_local_df(spark, labels, "doc_id long, quality int, toxic int")
    assert collect_sorted_rows(select_trusted_ids(labels_df)) == [(1,), (2,)]


def test_classifier_drops_low_quality_rows_and_leaves_others_unchanged(
    spark, in_small_pieces
):
    docs = documents(spark, make_bilingual_corpus() + make_edge_case_rows())
    filtered_df = filter_by_quality(docs, spark.range(150).toDF("doc_id"))
    id_counts = Counter(row.doc_id for row in filtered_df.collect())
    assert filtered_df.columns == docs.columns and set(filtered_df.collect()) <= set(
        docs.collect()
    )
    assert set(range(200)) <= set(id_counts) and not set(id_counts) & {
        None,
        200,
        201,
        202,
        203,
    }
    assert (
        id_counts[9001],
        id_counts[9002],
        id_counts[9007],
        id_counts[2**63 - 1],
    ) == (2, 2, 1, 1)


@pytest.mark.parametrize(("lang", "n_texts"), [("xa", 1), ("xa", 100), ("xb", 1)])
def test_drops_low_quality_rows_making_up_a_third_of_corpus(spark, lang, n_texts):
    # The low-quality rows are synthetic. Language xb has too few trusted documents for calibration.
    low_quality_rows = [
        (200 + n, generate_text(300 + n % n_texts, 150).upper(), lang, "web")
        for n in range(100)
    ]
    trusted_df = spark.range(200).where("id % 2 = 0 OR id < 30").toDF("doc_id")
    results = classify_quality(
        documents(spark, make_bilingual_corpus()[:200] + low_quality_rows), trusted_df
    ).collect()
    assert {row.doc_id for row in results if row.kept} == set(range(200))


def test_language_without_trusted_documents_uses_own_quantile_as_threshold(spark):
    trusted_df = spark.range(0, 200, 2).toDF("doc_id")
    quality_settings = QualitySettings(
        order=2, max_training_docs=30, corpus_quantile=0.4, margin=1.0
    )
    rows = make_bilingual_corpus() + [
        (1000 + seed, generate_text(1000 + seed, 40), None, "web") for seed in range(50)
    ]
    results = classify_quality(
        documents(spark, rows), trusted_df, quality_settings
    ).toPandas()
    assert results.groupby("lang", dropna=False).max_perplexity.nunique().tolist() == [
        1,
        1,
        1,
    ]
    null_lang_rows = results[results.lang.isna()]
    quantile = np.sort(null_lang_rows.perplexity)[19]
    assert quantile <= null_lang_rows.max_perplexity.max() < quantile * 10**0.001
    assert (results.kept == (results.perplexity <= results.max_perplexity)).all()


@pytest.mark.parametrize("texts", [[], [None, "some words"]])
def test_empty_tables(spark, texts):
    docs = documents(spark, make_document_rows(texts))
    assert classify_quality(docs, spark.range(0).toDF("doc_id")).where(
        "kept"
    ).count() == len(texts)
    assert apply_divergence_rules(docs).where(
        "base_failed AND NOT kept"
    ).count() == len(texts)


@pytest.mark.parametrize(
    ("job", "least_kept"), [(perplexity_filter, 0.98), (divergence_rules, 0.9)]
)
def test_jobs_agree_with_quality_labels(spark, medium_dir, job, least_kept):
    labels = pd.read_parquet(f"{medium_dir}/labels.parquet")
    retention_rate = (
        job(spark, medium_dir).toPandas().merge(labels).groupby("quality").kept.mean()
    )
    assert retention_rate[1] > least_kept and retention_rate[0] < 0.1
