"""Compare large-scale training on binned blocks with MLlib, using tables both can handle."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from shelfcast.models import binned_fit, trees
from shelfcast.models.importance import model_splits
from shelfcast.models.settings import ModelSpec, TreeSettings
from shelfcast.models.trees import TreeModel
from shelfcast.plans.training import baseline
from shelfcast.runtime import MLLIB_ROWS
from tests.session_settings import configured

SPEC = ModelSpec("y", ("smooth", "gappy", "step", "constant"), ids=("id",))
SMALL_TREE_SETTINGS = TreeSettings(
    max_trees=3, max_depth=3, learning_rate=0.5, max_bins=32
)
N_ROWS = 40_000


@pytest.fixture(scope="module")
def rows(spark):
    """Return a dataset larger than the sample used to compute bin thresholds."""
    return spark.range(0, N_ROWS, 1, 3).selectExpr(
        "id",
        "sin(id) AS smooth",
        "if(id % 5 = 0, null, id % 97 - 3) AS gappy",
        "id % 4 AS step",
        "1 AS constant",
        "2 * sin(id) + if(id % 5 = 0, 3, id % 97 / 50) + id % 4 + cos(3 * id) AS y",
    )


def fit_in_blocks(df, settings):
    with configured(df.sparkSession, {MLLIB_ROWS.key: "0"}):
        return TreeModel.fit(df, SPEC, settings)


def collect_predictions(model, df):
    return model.predict(df).toArrow().sort_by("id")["predicted"].to_numpy()


def collect_splits(spark, model):
    split_columns = (
        F.col("split.featureIndex"),
        F.col("split.leftCategoriesOrThreshold")[0],
    )
    columns = (
        "treeID",
        "id",
        *split_columns,
        "gain",
        "impurity",
        "prediction",
        "rawCount",
    )
    return np.array(sorted(model_splits(spark, model).select(*columns).collect()))


@pytest.mark.parametrize(
    "settings",
    [
        SMALL_TREE_SETTINGS,
        replace(SMALL_TREE_SETTINGS, max_bins=300, min_leaf_rows=3000, min_gain=0.4),
    ],
)
def test_binned_fit_matches_mllib_trees(spark, rows, settings):
    expected = TreeModel.fit(rows, SPEC, settings)
    actual = fit_in_blocks(rows, settings)
    np.testing.assert_allclose(
        collect_splits(spark, actual), collect_splits(spark, expected), atol=1e-9
    )
    np.testing.assert_allclose(
        collect_predictions(actual, rows),
        collect_predictions(expected, rows),
        atol=1e-9,
    )
    assert actual.first_trees(2).error_curve(rows) == pytest.approx(
        expected.error_curve(rows)[:2]
    )


def test_large_fit_avoids_row_caching_and_unpersists_blocks(
    spark, monkeypatch, tmp_path
):
    monkeypatch.setattr(
        trees, "_fit_by_mllib", lambda *_: pytest.fail("Fitted row by row")
    )
    df = spark.range(600_000).selectExpr("id", "id % 2 AS x", "double(id % 2) AS y")
    initial_rdd_ids = set(spark.sparkContext._jsc.getPersistentRDDs())
    model = TreeModel.fit(df, ModelSpec("y", ("x",), ("id",)), SMALL_TREE_SETTINGS)
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= initial_rdd_ids
    assert model_splits(spark, model).select("rawCount").collect() == [(600_000,)]
    model.save(spark, str(tmp_path))
    assert (
        PipelineModel.load(str(tmp_path))
        .transform(df)
        .filter("predicted != y")
        .isEmpty()
    )


def test_random_forest_resamples_rows_for_each_tree(spark, rows):
    forest_settings = replace(SMALL_TREE_SETTINGS, learner="forest", max_trees=4)
    model = fit_in_blocks(rows, forest_settings)
    sample_sizes = [
        row.rawCount for row in model_splits(spark, model).filter("id = 0").collect()
    ]
    assert len(set(sample_sizes)) == 4 and sample_sizes == pytest.approx(
        [N_ROWS] * 4, rel=0.02
    )
    expected = TreeModel.fit(rows, SPEC, forest_settings).evaluate(rows).rmse
    assert model.evaluate(rows).rmse == pytest.approx(expected, rel=0.05)


def test_trees_are_independent_of_batch_limits_and_partitioning(
    spark, rows, monkeypatch
):
    subsample_settings = replace(SMALL_TREE_SETTINGS, row_share=0.6, feature_share=0.7)
    expected = collect_splits(spark, fit_in_blocks(rows, subsample_settings))
    assert expected[0, -1] == pytest.approx(0.6 * N_ROWS, rel=0.02)
    limits = {
        "DRIVER_CELLS": 0,
        "TASK_CELLS": 220,
        "PIECE_CELLS": 150,
        "TREES_IN_A_ROW": 2,
    }
    for name, value in (limits | {"LEAST_ROWS_PER_TASK": N_ROWS // 2}).items():
        monkeypatch.setattr(binned_fit, f"_{name}", value)
    actual = collect_splits(
        spark, fit_in_blocks(rows.repartition(5, "smooth"), subsample_settings)
    )
    np.testing.assert_allclose(actual, expected, atol=1e-9)


def test_recaching_targets_does_not_change_trees(spark, rows, monkeypatch):
    settings = replace(SMALL_TREE_SETTINGS, max_trees=4, max_depth=2)
    expected = collect_splits(spark, fit_in_blocks(rows, settings))
    monkeypatch.setattr(binned_fit, "_REAPPLIED_NODES", 0)
    monkeypatch.setattr(binned_fit, "_TREES_IN_A_ROW", 2)
    np.testing.assert_allclose(
        collect_splits(spark, fit_in_blocks(rows, settings)), expected, atol=1e-9
    )


def test_deep_tree_predictions_match_mllib_on_integer_labels(rows):
    integer_df = rows.withColumn("y", F.round("y"))
    deep_settings = replace(SMALL_TREE_SETTINGS, max_trees=2, max_depth=8)
    integer_df = integer_df.withColumn("y", F.col("y") * 1000 + F.col("id") % 101)
    expected = TreeModel.fit(integer_df, SPEC, deep_settings)
    actual = fit_in_blocks(integer_df, deep_settings)
    np.testing.assert_allclose(
        collect_predictions(actual, integer_df),
        collect_predictions(expected, integer_df),
        atol=1e-7,
    )


@pytest.fixture
def binnings(monkeypatch, configure):
    """Force every fit to use `fit_binned` and return a list that records its calls."""
    calls, original_fit = [], trees.fit_binned
    configure(MLLIB_ROWS.key, "0")
    monkeypatch.setattr(
        trees, "fit_binned", lambda *args: calls.append(args) or original_fit(*args)
    )
    return calls


def patch_feature_table(df, jobs_module, monkeypatch):
    """Patch `jobs_module` to use `df` as its feature table and return the training split."""
    split_df = df.withColumn("split", F.expr("if(id < 30000, 'train', 'val')"))
    monkeypatch.setattr(jobs_module, "labelled_features", lambda *_: split_df)
    monkeypatch.setattr(jobs_module, "for_history_of", lambda _: SPEC)
    return split_df.filter("split = 'train'")


def test_training_curve_is_computed_during_binned_fit(
    spark, rows, binnings, monkeypatch
):
    train_df = patch_feature_table(rows, baseline, monkeypatch)
    calls = []
    original_error_curve = TreeModel.error_curve
    monkeypatch.setattr(
        TreeModel,
        "error_curve",
        lambda *args: calls.append(args) or original_error_curve(*args),
    )
    points = baseline.early_stopping_curve(
        spark, "", settings=SMALL_TREE_SETTINGS
    ).collect()
    [(model, _)] = calls
    assert [point.train_rmse for point in points] == pytest.approx(
        original_error_curve(model, train_df), rel=1e-12
    )
