import random
import zlib
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from shelfcast.llm.jobs import balanced_shards
from shelfcast.llm.sharding import (
    assign_shards,
    assign_bins,
    shard_documents,
    write_shards,
)
from tests.comparing import collect_sorted_rows
from tests.llm.made_up import (
    documents,
    get_id_text_pairs,
    make_document_rows,
    make_edge_case_rows,
)


def make_varied_texts(n_texts):
    """Generate texts of varied word count and word length to decouple byte, token and row counts."""
    rng = random.Random(0)
    return [
        f"{seed} " + ("x" * rng.choice([1, 12]) + " ") * int(rng.lognormvariate(3, 1))
        for seed in range(n_texts)
    ]


def assert_contiguous_slots(assignments):
    for _, slots in assignments.groupby("shard").slot:
        assert sorted(slots) == list(range(len(slots)))


def test_assign_bins_picks_feasible_bin_with_highest_dot_product():
    capacities = np.array([[5.0, 1.0], [4.0, 9.0], [1.0, 99.0]])
    demands = np.array([[2.0, 0.0], [3.0, 3.0], [0.5, 1.0]])
    assert assign_bins(demands, capacities).tolist() == [0, 1, 2]
    assert assign_bins(np.array([[8.0, 8.0]]), capacities).tolist() == [0]


def test_shards_are_balanced_by_bytes_tokens_and_rows(spark, in_small_pieces):
    texts = make_varied_texts(6000) + ["a popular text"] * 300
    assignments = assign_shards(
        documents(spark, make_document_rows(texts)), 8, lane_groups=1000
    ).toPandas()
    loads = (
        assignments.assign(rows=1).groupby("shard")[["size", "n_tokens", "rows"]].sum()
    )
    skew = (loads.max() - loads.min()) / loads.mean()
    assert len(loads) == 8 and skew["size"] < 0.002 and skew.max() < 0.05
    assert assignments[assignments.doc_id >= 6000].shard.nunique() == 1
    assert_contiguous_slots(assignments)


def test_bytes_stay_balanced_when_a_third_of_rows_are_empty(spark):
    assignments = assign_shards(
        documents(spark, make_document_rows(make_varied_texts(2000) + [None, ""] * 500))
    ).toPandas()
    sizes = assignments.groupby("shard")["size"].sum()
    assert (
        sizes.max() < 1.01 * sizes.min()
        and assignments[assignments["size"] == 1].shard.nunique() == 1
    )


def test_edge_case_sizes_checksums_and_order_independent_assignment(spark):
    rows = make_document_rows(make_varied_texts(50)) + make_edge_case_rows()
    assignments_df = assign_shards(documents(spark, rows), 4)
    assert collect_sorted_rows(
        assignments_df.select("doc_id", "size", "text_crc32")
    ) == sorted(
        (doc_id, len(text.encode()) + 1, zlib.crc32(text.encode()))
        for doc_id, text in get_id_text_pairs(rows)
    )
    assert_contiguous_slots(assignments_df.toPandas())
    assert collect_sorted_rows(
        assign_shards(documents(spark, rows[::-1]), 4)
    ) == collect_sorted_rows(assignments_df)


def test_written_shards_contain_all_rows_in_slot_order(spark, tmp_path):
    docs = documents(
        spark, make_document_rows(make_varied_texts(50)) + make_edge_case_rows()
    )
    written_df = write_shards(shard_documents(docs, 4), str(tmp_path), rows_per_file=5)
    expected_df = docs.where("doc_id IS NOT NULL").drop("shard", "slot")
    sort_keys = ("doc_id", "text")
    assert collect_sorted_rows(
        written_df.drop("shard", "slot"), *sort_keys
    ) == collect_sorted_rows(expected_df, *sort_keys)
    assert_contiguous_slots(written_df.select("shard", "slot").toPandas())
    for path in Path(tmp_path).glob("shard=*/*.parquet"):
        slots = pq.ParquetFile(path).read(["slot"])["slot"].to_pylist()
        assert slots == sorted(slots)


@pytest.mark.parametrize("texts", [[], [None]])
def test_fewer_documents_than_shards(spark, texts):
    assignments_df = assign_shards(documents(spark, make_document_rows(texts))).select(
        "shard", "slot"
    )
    assert collect_sorted_rows(assignments_df) == [(0, 0)] * len(texts)


def test_job_balances_bytes_and_colocates_duplicates(spark, medium_dir):
    docs = pq.read_table(f"{medium_dir}/documents.parquet").to_pandas()
    assignments = (
        balanced_shards(spark, medium_dir).toPandas().merge(docs, validate="1:1")
    )
    sizes = assignments.groupby("shard")["size"].sum()
    assert len(assignments) == len(docs) and len(sizes) == 16
    assert sizes.max() - sizes.min() < assignments["size"].quantile(0.1)
    assert assignments.groupby("text").shard.nunique().max() == 1
    assert_contiguous_slots(assignments)
