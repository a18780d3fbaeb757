"""Tests for deduplicating tables that are too large for a single task."""

import pytest
from pyspark.sql import functions as F

from shelfcast.operators import quality
from tests.comparing import assert_same_rows


def test_large_table_is_aggregated_only_after_single_shuffle(spark, capsys):
    df = spark.range(0, 6_000_000, 1, 2).selectExpr(
        "id AS row_id", "id AS a", "id / 2 AS b"
    )
    quality.deduplicate_with_counts(df, ["a", "b"]).explain()
    post_shuffle, pre_shuffle = capsys.readouterr().out.split("Exchange")
    assert "Aggregate" in post_shuffle and "Aggregate" not in pre_shuffle


@pytest.mark.parametrize(
    "item", ["nullif(id % 700, 3)", "if(id % 2 = 0, null, id % 700)"]
)
def test_repartitioned_deduplication_matches_group_by(
    spark, as_if_large, monkeypatch, item
):
    monkeypatch.setattr(quality, "_GROUPED_ROWS_PER_TASK", 500)
    price_expr = "array(0D, double('-0.0'), double('nan'), null, 1.5D, 1.5D)[int(id % 6)] AS price"
    input_df = spark.range(6_000).selectExpr(
        "id DIV 2 AS row_id", f"{item} AS item", price_expr
    )
    aggregations = F.min("row_id").alias("row_id"), F.count("*").alias("n_copies")
    actual = quality.deduplicate_with_counts(input_df, ["item", "price"])
    expected = (
        input_df.groupBy("item", "price").agg(*aggregations).select(*actual.columns)
    )
    assert_same_rows(
        *(df.withColumn("price", df.price.cast("string")) for df in (actual, expected))
    )
