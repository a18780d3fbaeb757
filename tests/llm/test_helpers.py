import random
from itertools import pairwise

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shelfcast.llm import packing
from shelfcast.llm.arrays import lengths_to_offsets
from shelfcast.llm.components import connected_components
from shelfcast.llm.scratch import workspace
from shelfcast.llm.skew import salted_join, with_total_before
from shelfcast.llm.words import hash_words, split_words
from shelfcast.runtime import get_shared_dir, create_local_df
from shelfcast.sources import folders
from tests.comparing import collect_sorted_rows
from tests.llm.brute_force import find_connected_components
from tests.llm.made_up import words_of


@given(st.lists(st.lists(st.integers(-(2**63), 2**63 - 1), max_size=6), max_size=6))
def test_varint_rows_round_trip_independently(rows):
    values = np.array([value for row in rows for value in row], np.int64)
    packed = packing.pack_varints(
        values, lengths_to_offsets(np.array([len(row) for row in rows], int))
    )
    assert packing.unpack_varints(packed).tolist() == values.tolist()
    assert [
        packing.unpack_varints(packed[i : i + 1]).tolist() for i in range(len(rows))
    ] == rows


@given(st.lists(st.text("ab\x00é\x1c\x85 \n\x0b", max_size=40), max_size=6))
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    column = pa.array(["before", *texts])[1:]
    expected = [words_of(text) for text in texts]
    word_array, offsets = split_words(column)
    assert [
        word_array[start:end].to_pylist() for start, end in pairwise(offsets)
    ] == expected
    hashes, hash_offsets = hash_words(column)
    assert hash_offsets.tolist() == offsets.tolist()
    words = word_array.to_pylist()
    assert len(set(zip(words, hashes))) == len(set(words)) == len(set(hashes))


def test_salted_join_spreads_hot_key_across_partitions(spark, as_if_large, configure):
    configure("spark.sql.adaptive.enabled", "false")
    skewed_df = spark.range(30_000).withColumn("key", F.expr("if(id % 3 = 0, -1, id)"))
    lookup_df = spark.range(-1, 20_000).select(
        F.col("id").alias("key"), F.lit(1).alias("found")
    )
    joined_df = salted_join(skewed_df, lookup_df, "key", ["id"], "left")
    assert collect_sorted_rows(joined_df.agg(F.count("*"), F.sum("found"))) == [
        (30_000, 10_000 + 13_333)
    ]
    assert (
        max(n for _, n in joined_df.groupBy(F.spark_partition_id()).count().collect())
        < 8_000
    )


def test_exclusive_prefix_sum_carries_across_ranges_within_group(spark):
    df = spark.range(500).selectExpr(
        "id", "id % 2 AS side", "xxhash64(id DIV 4) AS place"
    )
    prefix_sums_df = with_total_before(
        df, "before", F.col("id"), ["side"], F.col("place"), ["id"]
    )
    running_totals = [0, 0]
    for row in prefix_sums_df.orderBy("place", "id").collect():
        assert row.before == running_totals[row.side]
        running_totals[row.side] += row.id


def test_connected_components_on_path_star_and_random_graphs(spark, in_small_pieces):
    randrange = random.Random(1).randrange
    edges = [
        *pairwise(range(70)),
        *((999, leaf) for leaf in range(100, 300)),
        *((randrange(1000, 1060), randrange(1060, 1120)) for _ in range(70)),
    ]
    with workspace(spark) as materialise:
        components_df = connected_components(
            materialise(create_local_df(spark, edges, "left long, right long")),
            materialise,
        )
        labels = collect_sorted_rows(components_df)
    assert find_connected_components(dict(labels), labels) == find_connected_components(
        dict(labels), edges
    )
    assert len(labels) == len({node for edge in edges for node in edge})


def test_workspace_cleans_up_on_exit(spark):
    initial_names = folders.list_names(spark, get_shared_dir(spark))
    with workspace(spark) as materialise:
        assert materialise(spark.range(3)).count() == 3
    assert folders.list_names(spark, get_shared_dir(spark)) == initial_names
