import math
from collections import Counter

import pytest

from shelfcast.llm.mixing import (
    MixtureSettings,
    choose_exponent,
    mix_sources,
    sample_documents,
)
from tests.comparing import collect_sorted_rows
from tests.llm.made_up import (
    documents,
    make_document_rows,
    make_edge_case_rows,
    generate_text,
    words_of,
)


def make_skewed_source_rows():
    sources = ["web"] * 900 + ["books"] * 90 + [None] * 10
    return [
        (doc_id, "w " * (5 + doc_id % 11), "xa", source)
        for doc_id, source in enumerate(sources)
    ]


def test_exponent_meets_target_entropy_subject_to_max_epochs():
    source_sizes = {900: 1, 100: 1}
    entropy_75_25 = -(0.75 * math.log2(0.75) + 0.25 * math.log2(0.25))

    def get_exponent(**settings):
        return choose_exponent(source_sizes, 1000, MixtureSettings(**settings))

    assert get_exponent(target_entropy=entropy_75_25) == pytest.approx(0.5)
    assert get_exponent(target_entropy=1.0, max_epochs=2.5) == pytest.approx(0.5)
    assert get_exponent(target_entropy=0.1) == 1.0
    assert get_exponent(target_entropy=7.0, max_epochs=5) == 0.0
    assert (
        choose_exponent({50: 3}, 150, MixtureSettings())
        == choose_exponent({}, 0, MixtureSettings())
        == 1.0
    )
    with pytest.raises(ValueError, match="epochs"):
        get_exponent(max_epochs=0.9)


def test_samples_each_source_up_to_quota_with_contiguous_offsets(
    spark, in_small_pieces
):
    rows = make_skewed_source_rows()
    settings = MixtureSettings(
        budget=8000, target_entropy=1.2, max_epochs=20, block_tokens=50
    )
    sampled_rows = (
        mix_sources(documents(spark, rows), settings).orderBy("offset").collect()
    )
    tokens_by_source = Counter()
    for _, text, _, source in rows:
        tokens_by_source[source] += len(words_of(text))
    raw_weights = {
        source: n_tokens ** sampled_rows[0].exponent
        for source, n_tokens in tokens_by_source.items()
    }
    weights = {
        source: raw_weight / sum(raw_weights.values())
        for source, raw_weight in raw_weights.items()
    }
    assert -sum(
        weight * math.log2(weight) for weight in weights.values()
    ) == pytest.approx(1.2)

    copies_by_doc = Counter(row.doc_id for row in sampled_rows)
    for source, weight in weights.items():
        source_rows = [row for row in sampled_rows if row.source == source]
        end_offsets = [row.offset + row.n_tokens for row in source_rows]
        assert [row.offset for row in source_rows] == [0, *end_offsets[:-1]]
        assert 0 <= round(8000 * weight) - end_offsets[-1] < 15
        counts = [copies_by_doc[row[0]] for row in rows if row[3] == source]
        assert max(counts) - min(counts) <= 1
    first_epoch, second_epoch = (
        [
            row.doc_id
            for row in sampled_rows
            if (row.source, row.epoch) == ("books", epoch)
        ]
        for epoch in (0, 1)
    )
    assert first_epoch != second_epoch and sorted(first_epoch) == sorted(second_epoch)


def test_sampling_depends_on_seed_not_row_order_or_partitioning(spark, configure):
    def sample(rows, seed):
        settings = MixtureSettings(block_tokens=50, seed=seed)
        return collect_sorted_rows(mix_sources(documents(spark, rows), settings))

    baseline = sample(make_skewed_source_rows(), 0)
    configure("spark.sql.shuffle.partitions", "19")
    assert (
        sample(make_skewed_source_rows()[::-1], 0)
        == baseline
        != sample(make_skewed_source_rows(), 1)
    )


def test_proportional_mixing_keeps_nonblank_edge_case_rows(spark):
    docs_df = documents(spark, make_edge_case_rows())
    sampled_df = sample_documents(docs_df, MixtureSettings(target_entropy=0.0))
    expected = [
        row
        for row in collect_sorted_rows(docs_df, "doc_id", "text")
        if row[0] and words_of(row[1])
    ]
    assert (
        sampled_df.columns == docs_df.columns
        and collect_sorted_rows(sampled_df, "doc_id", "text") == expected
    )
    plan = sampled_df._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan


def test_uses_precomputed_token_count_column(spark):
    docs_df = documents(
        spark, make_document_rows(generate_text(seed, 9) for seed in range(3))
    )
    with_counts_df = docs_df.selectExpr(
        "doc_id", "text", "source", "array(7, -1, null)[doc_id] AS size"
    )
    assert collect_sorted_rows(
        mix_sources(with_counts_df, tokens="size").select("doc_id", "n_tokens")
    ) == [(0, 7)]


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_returns_no_rows_when_input_has_no_tokens(spark, texts):
    assert mix_sources(documents(spark, make_document_rows(texts))).count() == 0
