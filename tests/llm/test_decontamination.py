import pyarrow.parquet as pq
import pytest
import regex

from shelfcast.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    flag_contamination,
)
from shelfcast.llm.jobs import benchmark_contamination
from shelfcast.runtime import create_local_df
from tests.comparing import collect_sorted_rows
from tests.llm.brute_force import make_shingles
from tests.llm.made_up import (
    documents,
    replace_words,
    get_id_text_pairs,
    make_document_rows,
    make_edge_case_rows,
    generate_text,
)


def make_benchmark_df(spark, items):
    return create_local_df(spark, items, "item_id long, text string").selectExpr(
        "*", "1 AS doc_id"
    )


def brute_force_contamination(docs, items, threshold=0.8):
    def get_shingles(text, widths):
        words = regex.findall(r"[\p{L}\p{N}\p{M}]+", (text or "").lower())
        return {shingle for width in widths for shingle in make_shingles(words, width)}

    shingled_items = [(item_id, get_shingles(text, [5])) for item_id, text in items]
    overlaps = {
        (doc_id, item_id, len(item_shingles & doc_shingles) / len(item_shingles))
        for doc_id, doc_shingles in (
            (doc_id, get_shingles(text, range(1, 6))) for doc_id, text in docs
        )
        for item_id, item_shingles in shingled_items
        if item_shingles
    }
    return sorted(overlap for overlap in overlaps if overlap[2] >= threshold)


@pytest.mark.parametrize(("threshold", "is_large"), [(0.8, False), (0.5, True)])
def test_find_contamination_matches_brute_force(spark, request, threshold, is_large):
    if is_large:
        request.getfixturevalue("in_small_pieces")
    template = "which of the following is true of"
    items = [
        (size, generate_text(size, size, "xb"))
        for size in (3, 5, 6, 9, 14, 20, 36, 68, 140)
    ]
    items += [
        (200 + seed, f"{template} {generate_text(seed, 6, 'xb')}") for seed in range(12)
    ]
    items += [
        (300, None),
        (301, "?!"),
        (302, generate_text(9150, 400)[600:800]),
        (303, generate_text(9001, 30)),
    ]
    leaks = [text for _, text in items[:12]]
    texts = [
        *leaks,
        *(
            f"{generate_text(1, 3000)}\n{leak.title().replace(' ', ', ')}. {generate_text(2, 50)}"
            for leak in leaks
        ),
        *(
            f"{leak[: len(leak) * percent // 100]} {generate_text(3, 40)}"
            for leak in leaks
            for percent in (60, 88)
        ),
        *(f"{template} {replace_words(leak, 2)}" for leak in leaks),
    ]
    rows = make_document_rows(texts) + make_edge_case_rows()
    matches_df = find_contamination(
        documents(spark, rows), make_benchmark_df(spark, items), threshold
    )
    expected = brute_force_contamination(get_id_text_pairs(rows), items, threshold)
    assert len(expected) > 25 and collect_sorted_rows(matches_df) == expected


@pytest.mark.parametrize("is_large", [False, True])
def test_finds_short_and_unsegmented_items_in_longer_documents(
    spark, request, is_large
):
    if is_large:
        request.getfixturevalue("in_small_pieces")
    # Synthetic benchmark items.
    leaks = [
        "zork",
        "blue fen",
        "old red kiln",
        "who owns that moat",
        "蓝色的山有多高",
        "ภูเขาสูง",
    ]
    texts = [
        f"{generate_text(1, 30)} {leak.title()}, {generate_text(2, 30)}"
        for leak in leaks[:4]
    ]
    texts += [
        f"请问{leaks[4]}呢",
        f"มี{leaks[5]}มาก",
        f"{generate_text(3, 30)} blue fen",
    ]
    texts += ["zorks fen blue old red big kiln who owns that", "红色的山"]
    benchmark_df = make_benchmark_df(
        spark, [*enumerate(leaks), (9, generate_text(9, 20, "xb"))]
    )
    matches_df = find_contamination(
        documents(spark, make_document_rows(texts)), benchmark_df
    )
    assert collect_sorted_rows(matches_df) == [
        *((n, n, 1.0) for n in range(6)),
        (6, 1, 1.0),
    ]


def test_handles_duplicate_items_ties_and_null_ids(spark):
    text_a, text_b, text_c = (generate_text(seed, 20, "xb") for seed in range(3))
    benchmark_df = make_benchmark_df(
        spark,
        [(5, text_a), (5, text_a), (4, f"{text_a}!"), (None, text_b), (7, text_c)],
    )
    docs_df = documents(
        spark,
        make_document_rows(
            [f"{text_c} {text_b} {text_a}", text_b, generate_text(4, 50), None]
        )
        * 2,
    )
    assert collect_sorted_rows(flag_contamination(docs_df, benchmark_df)) == [
        (0, True, 3, 4, 1.0),
        (1, True, 1, None, 1.0),
        (2, False, 0, None, None),
        (3, False, 0, None, None),
    ]
    assert (
        collect_sorted_rows(drop_contaminated(docs_df, benchmark_df), "doc_id")
        == collect_sorted_rows(docs_df, "doc_id")[4:]
    )


def test_flags_long_document_containing_entire_benchmark(spark):
    items = [(seed, generate_text(seed, 30, "xb")) for seed in range(300)]
    filler = generate_text(0, 2000)
    docs_df = documents(
        spark, make_document_rows([" ".join(f"{filler} {text}" for _, text in items)])
    )
    assert collect_sorted_rows(
        flag_contamination(docs_df, make_benchmark_df(spark, items))
    ) == [(0, True, 300, 0, 1.0)]


def test_handles_empty_tables(spark):
    docs_df = documents(spark, make_document_rows(["some words"]))
    assert collect_sorted_rows(
        flag_contamination(docs_df, make_benchmark_df(spark, []))
    ) == [(0, False, 0, None, None)]
    assert (
        flag_contamination(
            documents(spark, []), make_benchmark_df(spark, [(1, "x")])
        ).count()
        == 0
    )


def test_job_flags_same_documents_as_brute_force(spark, medium_dir):
    docs, items = (
        list(
            zip(
                *pq.read_table(f"{medium_dir}/{name}.parquet")
                .select([0, 1])
                .to_pydict()
                .values()
            )
        )
        for name in ("documents", "benchmark")
    )
    flagged = (
        benchmark_contamination(spark, medium_dir).filter("contaminated").collect()
    )
    expected = {doc_id for doc_id, _, _ in brute_force_contamination(docs, items)}
    assert expected and {row.doc_id for row in flagged} == expected
