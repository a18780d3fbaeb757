import pytest
from pyspark.sql import functions as F

from shelfcast.operators import lookups
from shelfcast.operators.encoding import encode_labels
from shelfcast.operators.lookups import Lookup, attach, join_sparse_lookup
from shelfcast.operators.quality import find_new_rows
from shelfcast.runtime import BROADCAST_BYTES, parallelism, create_local_df
from tests.comparing import assert_same_rows, collect_sorted_rows


@pytest.fixture
def facts(spark):
    """Return a skewed fact table: a third of the rows share a key and a third have null keys."""
    bucket = F.col("row_id") % 3
    join_key = F.when(bucket == 0, 7).when(bucket == 1, F.col("row_id") % 500)
    return spark.range(30_000).toDF("row_id").withColumn("key", join_key)


@pytest.fixture
def names(spark):
    rows = [(7, "first"), (7, "second"), (None, "keyless"), (9_999, "unused")]
    return create_local_df(
        spark, rows + [(10, "ten"), (13, None)] * 3, "key bigint, name string"
    )


def test_small_lookup_matches_left_join(facts, names):
    lookup = Lookup.stored(names, ["key"])
    assert lookup.is_small
    expected = facts.join(names, "key", "left").select("row_id", "key", "name")
    assert_same_rows(attach(facts, lookup), expected)


def test_large_lookup_matches_left_join(facts, names, as_if_large):
    expected = facts.join(names, "key", "left").select("row_id", "key", "name")
    int_key_df = names.withColumn("key", F.col("key").cast("int"))
    assert_same_rows(attach(facts, Lookup.stored(int_key_df, ["key"])), expected)


@pytest.mark.parametrize("key_type", ["bigint", "int"])
def test_sparse_lookup_matches_left_join(facts, names, as_if_large, key_type):
    expected = facts.join(names, "key", "left").select("row_id", "key", "name")
    lookup = Lookup.stored(
        names.withColumn("key", F.col("key").cast(key_type)), ["key"]
    )
    assert_same_rows(join_sparse_lookup(facts, lookup), expected)


def test_unmatched_facts_skip_shuffle(spark, configure, monkeypatch):
    shuffled_counts = []

    def spy_attach(facts, *args, **kwargs):
        shuffled_counts.append(facts.count())
        return attach(facts, *args, **kwargs)

    monkeypatch.setattr(lookups, "attach", spy_attach)
    configure(BROADCAST_BYTES.key, "20000")
    facts_df = spark.range(20_000).selectExpr("id AS row_id", "id AS key")
    lookup_df = spark.range(0, 20_000, 10).selectExpr("id AS key", "id / 2 AS days")
    expected = facts_df.join(lookup_df, "key", "left").select("row_id", "key", "days")
    assert_same_rows(
        join_sparse_lookup(facts_df, Lookup.stored(lookup_df, ["key"])), expected
    )
    assert 2_000 <= sum(shuffled_counts) < 4_000


def test_large_lookup_spreads_hot_and_null_keys_across_partitions(
    facts, names, as_if_large, configure
):
    configure("spark.sql.adaptive.enabled", "false")
    joined_df = attach(facts, Lookup.stored(names.groupBy("key").count(), ["key"]))
    partition_sizes = [
        n for _, n in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 30_000
    assert max(partition_sizes) < 30_000 / 4


def test_duplicate_lookup_row_fanout_is_spread_across_partitions(
    spark, facts, as_if_large
):
    duplicates_df = spark.range(30_001).select(
        F.lit(1).alias("row_id"), F.lit("same").alias("name")
    )
    joined_df = attach(facts, Lookup.stored(duplicates_df, ["row_id"]))
    assert_same_rows(joined_df, facts.join(duplicates_df, "row_id", "left"))
    partition_sizes = [
        n for _, n in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) < sum(partition_sizes) / 4


@pytest.mark.parametrize("name", ["'same'", "string(id)"])
def test_broadcast_hot_key_fanout_is_spread_across_partitions(spark, facts, name):
    hot_key_df = spark.range(300_000).selectExpr("1L AS row_id", f"{name} AS name")
    lookup = Lookup.stored(hot_key_df, ["row_id"])
    partition_sizes = [
        n
        for _, n in attach(facts, lookup)
        .groupBy(F.spark_partition_id())
        .count()
        .collect()
    ]
    assert lookup.is_small and sum(partition_sizes) == 329_999
    assert max(partition_sizes) < 2 * sum(partition_sizes) / parallelism(spark)


def test_measured_size_overrides_spark_estimate(facts, names, configure, capsys):
    configure(BROADCAST_BYTES.key, "0")
    joined_df = attach(facts, Lookup.stored(names, ["key"]))
    joined_df.collect()
    joined_df.explain()
    final_plan, _ = capsys.readouterr().out.split("== Initial Plan ==")
    assert "SortMergeJoin" in final_plan


@pytest.mark.parametrize("limit", [0, 10_000])
def test_history_is_prefiltered_only_for_broadcastable_batch(
    spark, configure, capsys, limit
):
    configure(BROADCAST_BYTES.key, str(limit))
    # The rows (1, null) and (null, 1) have the same hash, as do 0 and -0.
    schema = "a double, b double"
    history_df = create_local_df(spark, [(1, None), (0.0, 0.0), (5, 5)], schema)
    batch_df = create_local_df(
        spark, [(1, None), (None, 1), (-0.0, 0), (2, 2)] * 2, schema
    )
    new_df = find_new_rows(batch_df, history_df)
    new_df.explain()
    assert ("LeftSemi" in capsys.readouterr().out) == (limit > 0)
    assert collect_sorted_rows(new_df) == [(None, 1), (2, 2)]


def test_lookup_size_includes_string_length(spark, configure):
    configure(BROADCAST_BYTES.key, "1000")
    long_string_df = create_local_df(spark, [(1, "x" * 2_000)], "key int, name string")
    assert not Lookup.stored(long_string_df, ["key"]).is_small
    assert Lookup.stored(long_string_df.drop("name"), ["key"]).is_small


def test_lookup_rejects_nested_columns(spark):
    with pytest.raises(TypeError, match="nested"):
        Lookup.stored(spark.range(1).withColumn("list", F.array("id")), ["id"])


def test_label_codes_are_lexicographic_and_unseen_values_get_next_code(spark):
    train_df = create_local_df(
        spark, zip(["2", "10", "unknown", "Духи", "Z", "2", None]), "name string"
    )
    names = ["2", "10", "Духи", "new", None]
    df = create_local_df(spark, enumerate(names), "row_id int, name string")
    encoded_df = encode_labels(df, {"name": "name"}, fit_on=train_df)
    assert collect_sorted_rows(encoded_df) == [(0, 1), (1, 0), (2, 4), (3, 5), (4, 5)]
