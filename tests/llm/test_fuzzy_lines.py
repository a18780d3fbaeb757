import random
import tracemalloc
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from shelfcast.llm import edit_join
from shelfcast.llm.edit_distance import batch_within_edits, within_edits
from shelfcast.llm.edit_join import PART_BYTES, find_cross_cluster_edges
from shelfcast.llm.fuzzy_lines import LineSimilarity, remove_repeated_lines
from shelfcast.llm.jobs import fuzzy_lines
from shelfcast.llm.scratch import stored
from shelfcast.llm.simhash import N_BLOCKS, normalise_lines, pigeonhole_keys, simhash
from tests.comparing import collect_sorted_rows
from tests.llm.brute_force import find_connected_components
from tests.llm.made_up import (
    documents,
    replace_words,
    get_id_text_pairs,
    make_document_rows,
    make_edge_case_rows,
    generate_text,
)
from tests.session_settings import configured


def edit_distance(left, right):
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_char != right_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


def majority_blocks(hashes):
    blocks = []
    for block in range(N_BLOCKS):
        block_hashes = [h for h in hashes if (h >> 7) % N_BLOCKS == block]
        bit_counts = [
            *(sum(h >> bit & 1 for h in block_hashes) for bit in range(7)),
            len(block_hashes),
        ]
        blocks.append(
            sum(
                1 << bit
                for bit, count in enumerate(bit_counts)
                if 2 * count > len(block_hashes)
            )
        )
    return blocks


def brute_force_fuzzy_dedup(docs):
    normalised = {
        (doc_id, text): normalise_lines(pa.array(text.split("\n")))
        for doc_id, text in docs
    }
    first_seen = {}
    for doc, lines in sorted(normalised.items()):
        for line_no, line in enumerate(lines):
            first_seen.setdefault(line, (doc, line_no))
    first_seen.pop(b"", None)
    edges = [
        (first_seen[left], first_seen[right])
        for left, right in combinations(first_seen, 2)
        if within_edits(left, right, max(len(left), len(right)) // 10)
        and 10 * edit_distance(left, right) <= max(len(left), len(right))
    ]
    representatives = set(
        find_connected_components(first_seen.values(), edges).values()
    )
    results = []
    for doc in docs:
        lines = doc[1].split("\n")
        retained = [
            line
            for i, line in enumerate(lines)
            if not normalised[doc][i] or (doc, i) in representatives
        ]
        results.append(
            (doc[0], "\n".join(retained), len(lines), len(lines) - len(retained))
        )
    return sorted(results), len(edges)


@given(
    st.text("ab", max_size=14),
    st.text("ab", max_size=14),
    st.integers(0, 15),
    st.booleans(),
)
def test_within_edits_matches_reference_distance(left, right, max_edits, padded):
    padding = "0123456789" * 20 * padded
    distance = edit_distance(left, right)
    left = padding + left + padding
    right = padding + right + padding
    assert within_edits(left.encode(), right.encode(), max_edits) == (
        distance <= max_edits
    )


@pytest.mark.parametrize("seed", range(20))
def test_within_edits_is_exact_on_long_lines(seed):
    rng = random.Random(seed)
    line = generate_text(seed, 60)
    left = line.encode()
    right = replace_words(line, *rng.sample(range(60), seed))[seed:].encode()
    distance = edit_distance(left, right)
    for max_edits in (distance // 3, distance - 1, distance, distance + 9):
        assert within_edits(left, right, max_edits) == (distance <= max_edits)
        assert within_edits(right, left, max_edits) == (distance <= max_edits)


@given(
    st.lists(
        st.tuples(*[st.text("ab\0", max_size=14)] * 2, st.integers(0, 15)), max_size=6
    )
)
def test_batch_within_edits_matches_reference_distance(pairs):
    lefts, rights = ([pair[side].encode() for pair in pairs] for side in (0, 1))
    actual = batch_within_edits(
        lefts, rights, np.array([max_edits for *_, max_edits in pairs], int)
    )
    assert actual.tolist() == [
        edit_distance(left, right) <= max_edits for left, right, max_edits in pairs
    ]


def test_batch_within_edits_matches_scalar_version_across_lengths():
    rng, lefts, rights = random.Random(0), [], []
    for seed in range(600):
        n_words = rng.randrange(1, 500)
        line, positions = generate_text(seed, n_words), rng.sample(
            range(n_words), n_words * seed // 3000
        )
        lefts.append(line.encode())
        rights.append(replace_words(line, *positions).encode())
    max_edits = np.array([len(line) // 10 for line in lefts])
    expected = list(map(within_edits, lefts, rights, max_edits.tolist()))
    assert (
        100 < sum(expected) < 500
        and batch_within_edits(lefts, rights, max_edits).tolist() == expected
    )


def test_simhash_sets_bits_by_majority_vote():
    features = np.random.default_rng(0).integers(
        0, 2**64, 25_000, np.uint64
    ) | np.uint64(1)
    offsets = [0, 1, 3, 258, *range(514, 4000, 3), 25_000]
    expected = [
        majority_blocks(features[a:b].tolist()) for a, b in zip(offsets, offsets[1:])
    ]
    assert simhash(features, np.array(offsets)).tolist() == expected


def get_keys_per_fingerprint(fingerprints, key_blocks):
    keys, offsets = pigeonhole_keys(fingerprints, key_blocks)
    return [part.tolist() for part in np.split(keys, offsets[1:-1])]


@given(st.lists(st.integers(0, 63), max_size=7, unique=True), st.integers(1, 8))
def test_similar_fingerprints_always_share_a_key(changed_blocks, key_blocks):
    fingerprints = np.tile(np.arange(128, 128 + N_BLOCKS, dtype=np.uint8), (2, 1))
    fingerprints[1, changed_blocks] ^= 1
    left_keys, right_keys = get_keys_per_fingerprint(fingerprints, key_blocks)
    assert set(left_keys) & set(right_keys)


@given(
    st.sets(st.integers(0, 63)),
    st.sets(st.integers(0, 63), max_size=4),
    st.integers(1, 8),
)
def test_shared_keys_match_shared_runs_of_nonempty_blocks(
    nonempty_blocks, changed_blocks, key_blocks
):
    def get_runs(blocks):
        starts = {
            block // 4: i for i, block in reversed(list(enumerate(blocks)))
        }.values()
        return {frozenset((blocks[i:] + blocks[:i])[:key_blocks]) for i in starts}

    block_ids = sorted(nonempty_blocks), sorted(nonempty_blocks ^ changed_blocks)
    fingerprints = np.zeros((2, N_BLOCKS), np.uint8)
    fingerprints[0, block_ids[0]] = fingerprints[1, block_ids[1]] = 200
    (left_keys, right_keys), (left_runs, right_runs) = get_keys_per_fingerprint(
        fingerprints, key_blocks
    ), map(get_runs, block_ids)
    assert (len(left_keys), len(right_keys)) == (len(left_runs), len(right_runs))
    assert len(set(left_keys) & set(right_keys)) == len(left_runs & right_runs)


def test_near_duplicate_recall_is_at_least_90_percent_across_lengths(spark):
    rng = random.Random(0)
    lengths = (15, 30, 60, 120)
    texts = []
    for seed in range(400):
        n_words = lengths[seed % 4]
        words = generate_text(seed, n_words).split()
        line = " ".join(words)
        for pos in rng.sample(range(n_words), n_words // 15):
            words[pos] += "x"
        texts.append(f"{line}\n{' '.join(words)}")
    deduped_rows = remove_repeated_lines(
        documents(spark, make_document_rows(texts))
    ).collect()
    assert all(
        texts[row.doc_id].startswith(row.text) and row.text for row in deduped_rows
    )
    for length_idx in range(4):
        assert (
            sum(row.n_removed for row in deduped_rows if row.doc_id % 4 == length_idx)
            >= 90
        )


def add_typos(line, positions, edit_types):
    """Apply one synthetic edit at each position, cycling through `edit_types`."""
    chars = list(line)
    for i, pos in enumerate(positions):
        replacements = {"s": "q", "i": chars[pos] + "q", "d": ""}
        chars[pos] = replacements[edit_types[i % len(edit_types)]]
    return "".join(chars)


def test_removes_near_duplicates_at_threshold_across_lengths_and_edit_types(spark):
    rng, cases = random.Random(0), []
    for n_words in (4, 6, 15, 120, 1000, 3000):
        for edit_types in ("s", "i", "d", "sid"):
            for pattern_idx in range(4):
                line = generate_text(len(cases), n_words)
                length, max_edits = len(line), len(line) // 10
                spaced_positions = range(9, length, 10)
                random_positions = rng.sample(range(length), max_edits)
                positions = (
                    spaced_positions,
                    random_positions,
                    range(max_edits),
                    range(length - max_edits, length),
                )[pattern_idx]
                pair = normalise_lines(
                    pa.array([line, add_typos(line, positions, edit_types)])
                )
                cases.append((pair, within_edits(*pair, max(map(len, pair)) // 10)))
    docs_df = documents(
        spark, make_document_rows(b"\n".join(pair).decode() for pair, _ in cases)
    )
    expected = [
        (doc_id, int(is_near_dup)) for doc_id, (_, is_near_dup) in enumerate(cases)
    ]
    assert sum(is_near_dup for _, is_near_dup in cases) > 80
    assert (
        collect_sorted_rows(
            remove_repeated_lines(docs_df).select("doc_id", "n_removed")
        )
        == expected
    )


@pytest.mark.parametrize("tenths", [1, 3])
def test_partitioned_dedup_of_similar_short_lines_matches_all_pairs(spark, tenths):
    rng = random.Random(tenths)
    base_lines = [
        "".join(rng.choices("abcdef", k=rng.randrange(4, 45))) for _ in range(60)
    ]
    lines = [
        add_typos(
            base, rng.sample(range(len(base)), rng.randrange(4)), rng.sample("sid", 3)
        )
        for base in base_lines * 5
    ]
    edges = [
        (i, j)
        for (i, left), (j, right) in combinations(enumerate(map(str.encode, lines)), 2)
        if within_edits(left, right, max(len(left), len(right)) * tenths // 10)
    ]
    with configured(spark, {PART_BYTES.key: "700"}):
        docs_df = documents(spark, make_document_rows(lines))
        deduped_rows = remove_repeated_lines(
            docs_df, LineSimilarity(1 - tenths / 10)
        ).collect()
    representatives = set(find_connected_components(range(len(lines)), edges).values())
    assert {row.doc_id for row in deduped_rows if row.text} == representatives


def test_multi_part_band_has_bounded_replication_per_shuffle(
    spark, configure, monkeypatch
):
    rng, shuffle_sizes = random.Random(0), []
    prefixes = [rng.randbytes(39) for _ in range(150)]
    rows = list(
        enumerate(prefix + suffix for prefix in prefixes for suffix in (b"a", b"b"))
    )
    lines_df = stored(
        spark.createDataFrame(rows, "label long, content binary").coalesce(1)
    )
    original_repartition = type(lines_df).repartitionById

    def spy_repartition(df, *args):
        shuffle_sizes.append(df.count())
        return original_repartition(df, *args)

    monkeypatch.setattr(type(lines_df), "repartitionById", spy_repartition)
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 1)
    configure(PART_BYTES.key, "4000")
    edges_df = find_cross_cluster_edges(
        lines_df, lines_df.selectExpr("40 AS length"), 0.1, stored
    )
    assert {tuple(sorted(edge)) for edge in edges_df.collect()} == {
        (i, i + 1) for i in range(0, len(rows), 2)
    }
    assert max(shuffle_sizes) < 1.5 * len(rows) < sum(shuffle_sizes)


def test_tile_peak_memory_is_a_small_multiple_of_text_size():
    # Synthetic lines of random letters; only the first two are near-duplicates.
    chars = np.random.default_rng(0).integers(97, 123, (40_000, 200), np.uint8)
    chars[1, 5:] = chars[0, 5:]
    tile = pa.table(
        {"content": list(map(bytes, chars)), "label": np.arange(len(chars))}
    )
    tracemalloc.start()
    try:
        text, metadata = edit_join._concat_batches(tile.to_batches(5000))
        labels = metadata["label"].to_numpy()
        line_buffer = edit_join._LineBuffer(
            text, metadata["length"].to_numpy(), labels, 0.1
        )
        edges = np.concatenate(list(line_buffer.links(labels, labels)))
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert edges.tolist() == [[0, 1], [1, 0]] and peak_bytes < 16 * chars.size


def test_dedup_matches_hand_computed_example(spark):
    texts = [
        "Page 1 of 9\n\nfirst\n--\nFIRST!",
        "second\n\n page 2, of 9\r\n--\n",
        "first",
        None,
    ]
    assert collect_sorted_rows(
        remove_repeated_lines(documents(spark, make_document_rows(texts)))
    ) == [
        (0, "Page 1 of 9\n\nfirst\n--", 5, 1),
        (1, "second\n\n--\n", 5, 1),
        (2, "", 1, 1),
        (3, "", 1, 0),
    ]


def test_dedup_matches_brute_force_on_edge_cases(spark, in_small_pieces):
    boilerplate = generate_text(1, 40, "xb")
    rng = random.Random(0)
    permuted = [" ".join(rng.sample(boilerplate.split(), 40)) for _ in range(3)]
    variants = [replace_words(boilerplate, pos) for pos in range(0, 40, 2)]
    variants += [
        *permuted,
        *(replace_words(line, 5) for line in permuted),
        boilerplate,
        "",
    ]
    texts = [
        "\n".join(
            [
                generate_text(seed, 12),
                rng.choice(variants),
                "Share this",
                rng.choice(variants),
            ]
        )
        for seed in range(60)
    ]
    rows = make_document_rows(texts) + make_edge_case_rows()
    expected, n_edges = brute_force_fuzzy_dedup(get_id_text_pairs(rows))
    assert (
        n_edges > 20
        and collect_sorted_rows(remove_repeated_lines(documents(spark, rows)))
        == expected
    )


@pytest.mark.parametrize("texts", [[], [None, "\n"]])
def test_dedup_handles_empty_and_blank_input(spark, texts):
    rows = make_document_rows(texts)
    deduped_df = remove_repeated_lines(documents(spark, rows))
    assert (
        collect_sorted_rows(deduped_df)
        == brute_force_fuzzy_dedup(get_id_text_pairs(rows))[0]
    )


def test_job_output_has_no_duplicate_lines(spark, small_dir):
    deduped_rows = fuzzy_lines(spark, small_dir).collect()
    lines = [
        line
        for row in deduped_rows
        for line in normalise_lines(pa.array(row.text.split("\n")))
        if line
    ]
    assert (
        len(lines) == len(set(lines)) > sum(row.n_removed for row in deduped_rows) > 0
    )
