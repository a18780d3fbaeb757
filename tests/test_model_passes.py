"""Test that the steps around model fitting limit expensive operations to the required rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfcast.models.binning import compute_split_thresholds
from shelfcast.models.effects import typical_values
from shelfcast.models.ridge import fit_ridge_by_group
from shelfcast.models.settings import ModelSpec, TreeSettings
from shelfcast.models.trees import TreeModel
from shelfcast.operators.lookups import cluster_by_keys
from shelfcast.plans.training import baseline


def get_query_plan(df):
    """Return the optimized logical plan as a string, with the final operator first."""
    return df._jdf.queryExecution().optimizedPlan().toString()


@pytest.fixture(scope="module")
def rows(spark):
    """Return skewed data: half of the rows belong to one shop and some have a null shop."""
    return spark.range(0, 40_000, 1, 3).selectExpr(
        "id",
        "if(id % 2 = 0, 0, nullif(id % 10, 9)) AS shop",
        "sin(id) AS x",
        "id % 7 / 2 AS y",
    )


def test_ridge_preaggregates_in_arrow_and_matches_closed_form(rows, configure):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "700")
    models_df = fit_ridge_by_group(rows, "shop", {"x": F.col("x")}, "y", 2.0)
    assert "MapInArrow" in get_query_plan(models_df).partition("Aggregate")[2]
    weights_by_shop = {shop: coefs for shop, *coefs in models_df.collect()}
    records = rows.collect()
    assert set(weights_by_shop) == {0, 1, 3, 5, 7, None}
    for shop, weights in weights_by_shop.items():
        shop_data = np.array([(1, row.x, row.y) for row in records if row.shop == shop])
        design_matrix = shop_data[:, :2]
        labels = shop_data[:, 2]
        expected = np.linalg.solve(
            design_matrix.T @ design_matrix + np.diag([0, 2]), design_matrix.T @ labels
        )
        np.testing.assert_allclose(weights, expected, rtol=0, atol=1e-12)


def test_clustering_splits_only_hot_keys_across_partitions(rows):
    skewed_df = rows.withColumn("shop", F.expr("if(id % 2 = 0, null, id % 1000)"))
    clustered_pdf = (
        cluster_by_keys(skewed_df, ["shop"])
        .withColumn("task", F.spark_partition_id())
        .toPandas()
    )
    assert sorted(clustered_pdf.id) == list(range(40_000))
    assert clustered_pdf.task.value_counts().max() < len(clustered_pdf) / 3
    assert clustered_pdf.groupby("shop").task.nunique().max() == 1


def test_error_histogram_scores_only_test_rows(spark, rows, monkeypatch):
    split_df = rows.where("id < 200").withColumn(
        "split", F.expr("if(id < 177, 'train', 'test')")
    )
    model = TreeModel.fit(
        split_df, ModelSpec("y", ("x",), ("id",)), TreeSettings(max_trees=1)
    )
    captured_dfs = []
    original_histogram = baseline.error_histogram
    monkeypatch.setattr(baseline, "_fit_baseline", lambda *_: (model, split_df))
    monkeypatch.setattr(
        baseline,
        "error_histogram",
        lambda df: captured_dfs.append(df) or original_histogram(df),
    )
    metrics_df = baseline.train_baseline_model(spark, "").select("split", "n")
    assert dict(metrics_df.collect()) == {"train": 177, "test": 23}
    [scored_df] = captured_dfs
    after_scoring, _, before_scoring = get_query_plan(scored_df).rpartition("UDF")
    assert (
        scored_df.count() == 23
        and "Filter" in before_scoring
        and "Filter" not in after_scoring
    )


def test_threshold_sampling_is_pushed_below_lookup_joins(spark, rows, monkeypatch):
    sizes_df = spark.range(10).selectExpr("id AS shop", "id * 2D AS size")
    joined_df = rows.join(F.broadcast(sizes_df), "shop", "left")
    plans, original_to_arrow = [], type(rows).toArrow
    monkeypatch.setattr(
        type(rows),
        "toArrow",
        lambda df: plans.append(get_query_plan(df)) or original_to_arrow(df),
    )
    size_col = F.coalesce("size", F.lit(-2.0))
    settings = TreeSettings(max_bins=8)
    [thresholds] = compute_split_thresholds(
        joined_df, [size_col], joined_df.select("id"), 40_000, settings
    )
    assert thresholds.tolist() == [-1, 1, 4, 8, 12]
    assert "LeftSemi" in plans[0].partition("LeftOuter")[2]


def test_typical_values_are_exact_quantiles(spark):
    df = spark.range(0, 200_000, 1, 3).selectExpr(
        "id * 7 % 200000 + 1 AS wide",
        "int(id % 50 = 0) AS flag",
        "double(null) AS blank",
    )
    assert typical_values(df, df.columns) == {
        "wide": [2_000, 50_000, 100_000, 150_000, 180_000, 198_000],
        "flag": [0, 1],
        "blank": [],
    }
