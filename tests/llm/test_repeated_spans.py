import hashlib
import random
import re

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from shelfcast.llm.jobs import repeated_spans
from shelfcast.llm.repeated_spans import remove_repeated_spans
from shelfcast.llm.suffix_array import build_suffix_array
from tests.comparing import collect_sorted_rows
from tests.llm.made_up import (
    documents,
    replace_words,
    get_id_text_pairs,
    make_document_rows,
    make_edge_case_rows,
    generate_text,
)


def brute_force_span_dedup(docs, min_length):
    encoded = sorted((doc_id, text.encode()) for doc_id, text in docs)
    first_doc_by_window, results = {}, []
    for doc_id, data in encoded:
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - min_length + 1):
            if (
                first_doc_by_window.setdefault(data[start : start + min_length], doc_id)
                < doc_id
            ):
                duplicate_mask[start : start + min_length] = b"\1" * min_length
        spans = [run.span() for run in re.finditer(b"\1+", duplicate_mask)]
        deduped = bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
        results.append((doc_id, len(data), spans, deduped))
    return sorted(results)


def cut(spark, rows, **options):
    result = remove_repeated_spans(documents(spark, rows), **options).collect()
    return sorted(
        (row[0], row[1], list(map(tuple, row.spans)), bytes(row.kept)) for row in result
    )


@given(st.lists(st.sampled_from(b"\x00\x00\x00a\xff"), max_size=120).map(bytes))
def test_suffix_array_sorts_all_suffixes(data):
    actual = build_suffix_array(np.frombuffer(data, np.uint8))
    assert actual.tolist() == sorted(range(len(data)), key=lambda start: data[start:])


def test_suffix_array_sorts_to_given_depth_across_bucket_batches():
    rng = random.Random(0)
    chunks = [bytes(rng.choices(b"ab", k=23)) for _ in range(6)]
    data = b"".join(rng.choices(chunks, k=3000))
    prefixes = [
        data[start : start + 50]
        for start in build_suffix_array(np.frombuffer(data, np.uint8), 50)
    ]
    assert prefixes == sorted(data[start : start + 50] for start in range(len(data)))


def test_matches_hand_computed_example(spark):
    texts = [
        "0123456789 abcdefgh",
        "<0123456789>",
        "abcdefgh01234567",
        "0123456",
        "xyxyxyxyxyxy",
    ]
    assert [row[2:] for row in cut(spark, make_document_rows(texts), length=8)] == [
        ([], b"0123456789 abcdefgh"),
        ([(1, 11)], b"<>"),
        ([(0, 16)], b""),
        ([], b"0123456"),
        ([], b"xyxyxyxyxyxy"),
    ]


@pytest.mark.parametrize(("length", "crowded"), [(50, 2000), (50, 3), (9, 5), (100, 4)])
def test_matches_brute_force_on_edge_cases(spark, in_small_pieces, length, crowded):
    passage = generate_text(1, 90, "xb")
    rng = random.Random(2)
    texts = [
        *(
            f"{generate_text(seed, 20)} {passage[seed : 60 + 9 * seed]} {generate_text(-seed, 9)}"
            for seed in range(40)
        ),
        *(replace_words(passage, position) for position in range(0, 90, 7)),
        *("".join(rng.choices("ab", [9, 1], k=300)) for _ in range(10)),
        *(["w" * 49, "w" * 50, "w" * 51, "é" * 200, "è" + "é" * 30, passage, passage]),
    ]
    rows = make_document_rows(texts) + make_edge_case_rows()
    expected = brute_force_span_dedup(get_id_text_pairs(rows), length)
    assert cut(spark, rows, length=length, crowded=crowded) == expected


@pytest.mark.parametrize("texts", [[], [None], ["", "short"], [generate_text(1, 200)]])
def test_tables_without_repeated_spans(spark, texts):
    rows = make_document_rows(texts)
    assert cut(spark, rows) == brute_force_span_dedup(get_id_text_pairs(rows), 50)


def test_job_counts_and_digests_match_brute_force(spark, medium_dir):
    table = pq.read_table(f"{medium_dir}/documents.parquet").to_pydict()
    assert collect_sorted_rows(repeated_spans(spark, medium_dir)) == [
        (
            doc_id,
            size,
            size - len(deduped),
            len(spans),
            hashlib.sha256(deduped).hexdigest(),
        )
        for doc_id, size, spans, deduped in brute_force_span_dedup(
            zip(table["doc_id"], table["text"]), 50
        )
    ]
