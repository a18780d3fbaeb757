import math
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow.parquet as pq
import pytest

from shelfcast.llm.arrays import mix64
from shelfcast.llm.jobs import near_duplicates
from shelfcast.llm.linking import cluster_items
from shelfcast.llm.near_duplicates import drop_near_duplicates, cluster_near_duplicates
from shelfcast.llm.scratch import workspace
from shelfcast.llm.weighted_minhash import compute_minhash_signatures
from shelfcast.runtime import create_local_df
from tests.comparing import collect_sorted_rows
from tests.llm.brute_force import find_connected_components, make_shingles
from tests.llm.made_up import (
    documents,
    replace_words,
    get_id_text_pairs,
    make_document_rows,
    make_edge_case_rows,
    generate_text,
    words_of,
)


def brute_force_near_duplicates(docs):
    docs = sorted(docs)
    shingle_counts = [
        Counter(make_shingles(words_of(text.lower()))) for _, text in docs
    ]
    doc_freq = Counter(shingle for counts in shingle_counts for shingle in counts)
    weights = [
        {
            key: n * (1 - 0.5 * math.log(doc_freq[key], len(docs)))
            for key, n in counts.items()
        }
        for counts in shingle_counts
    ]
    totals = [sum(doc_weights.values()) for doc_weights in weights]

    def is_duplicate_pair(i, j):
        shared = weights[i].keys() & weights[j].keys()
        overlap = sum(min(weights[i][key], weights[j][key]) for key in shared)
        is_similar = overlap > 0 and overlap >= 0.8 * (totals[i] + totals[j] - overlap)
        return is_similar or docs[i][1] == docs[j][1]

    indices = range(len(docs))
    clusters = find_connected_components(
        indices, (pair for pair in combinations(indices, 2) if is_duplicate_pair(*pair))
    )
    return sorted((docs[index][0], docs[root][0]) for index, root in clusters.items())


@pytest.mark.parametrize("scale", [1.0, 0.7, 0.2])
def test_minhash_collision_rate_matches_weighted_jaccard(scale):
    weights = np.random.default_rng(0).uniform(0.5, 4, 100)
    left = weights * (np.arange(100) < 90)
    right = scale * weights * (np.arange(100) >= 10)
    keys = mix64(np.concatenate([np.flatnonzero(left), np.flatnonzero(right)]))
    nonzero_weights = np.concatenate([left[left > 0], right[right > 0]])
    signatures = compute_minhash_signatures(
        keys, nonzero_weights, np.array([0, 90, 180]), 5000
    )
    expected = np.minimum(left, right).sum() / np.maximum(left, right).sum()
    assert np.mean(signatures[0] == signatures[1]) == pytest.approx(expected, abs=0.02)


def test_clustering_finds_links_between_non_leader_items(spark):
    values = [0, 1, 2, 3, 10, 11, 12, 20]
    items_df = create_local_df(spark, [(value,) for value in values], "item long")

    def matches(left, right):
        return [abs(a - b) == 1 for a, b in zip(left.to_pylist(), right.to_pylist())]

    with workspace(spark) as store:
        outline_expr = "struct(item AS size, item + 2 AS reach) AS outline"
        bucketed_df = items_df.selectExpr(
            "7L AS bucket", "item", "item AS rank", outline_expr
        )
        contents_df = items_df.selectExpr("item", "item AS content")
        labels = collect_sorted_rows(
            cluster_items(bucketed_df, contents_df, matches, store)
        )
    assert labels == [(0, 0), (1, 0), (2, 0), (3, 0), (10, 10), (11, 10), (12, 10)]


def test_clusters_match_brute_force_on_edge_cases(spark, in_small_pieces):
    frequent_text = generate_text(1, 200)
    chain_text = generate_text(2, 300)
    footer = generate_text(3, 150)
    texts = [
        *(replace_words(frequent_text, position) for position in range(0, 200, 3)),
        *[frequent_text, frequent_text.upper().replace(" ", "\n")] * 10,
        *(replace_words(chain_text, *range(5, 40 * step, 10)) for step in range(8)),
        *(f"{generate_text(seed, seed)} {footer}" for seed in range(4, 40, 2)),
        *("one two", "One  two", "one two three", "la " * 50, "la " * 55, "la " * 200),
        replace_words(make_edge_case_rows()[-1][1], 17, 20_000),
    ]
    rows = make_document_rows(texts) + make_edge_case_rows()
    clusters_df = cluster_near_duplicates(documents(spark, rows))
    assert collect_sorted_rows(
        clusters_df.select("doc_id", "class_id")
    ) == brute_force_near_duplicates(get_id_text_pairs(rows))
    assert clusters_df.filter("kept != (doc_id = class_id)").count() == 0


def test_deduplication_keeps_one_unmodified_row_per_cluster(spark):
    text = generate_text(1, 200)
    rows = (
        make_document_rows(
            [text, replace_words(text, 50), None, "", generate_text(2, 50)]
        )
        * 2
    )
    docs = documents(
        spark, [*rows, (0, text, "xb", None), (None, generate_text(3, 50), "xa", "web")]
    )
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert [row[0] for row in collect_sorted_rows(deduped_df, "doc_id")] == [0, 2, 4]
    assert set(deduped_df.collect()) <= set(docs.collect())


@pytest.mark.parametrize("texts", [[], [None]])
def test_tables_without_shingles(spark, texts):
    assert cluster_near_duplicates(
        documents(spark, make_document_rows(texts))
    ).count() == len(texts)


def test_job_matches_brute_force(spark, small_dir):
    table = pq.read_table(f"{small_dir}/documents.parquet").to_pydict()
    actual_df = near_duplicates(spark, small_dir).select("doc_id", "class_id")
    assert collect_sorted_rows(actual_df) == brute_force_near_duplicates(
        zip(table["doc_id"], table["text"])
    )
