"""Test model components on small synthetic datasets with a known signal."""

from dataclasses import replace
from itertools import pairwise

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F
from shelfcast.models.effects import partial_dependence, typical_values
from shelfcast.models.importance import predictor_importance
from shelfcast.models.intervals import ErrorMargins
from shelfcast.models.settings import TUNED, ModelSpec, TreeSettings
from shelfcast.models.trees import TreeModel
from shelfcast.operators.errors import compute_error_metrics, with_residual
from shelfcast.runtime import create_local_df
from shelfcast.sources.tables import SchemaError
from tests.comparing import assert_same_rows, collect_sorted_rows

SPEC = ModelSpec("y", ("strong", "gappy", "noise", "constant"), ids=("id",))
TINY_TREE_SETTINGS = TreeSettings(
    max_trees=3, max_depth=2, learning_rate=0.5, min_leaf_rows=1
)


@pytest.fixture(scope="module")
def rows(spark):
    """Return training data whose label depends on `strong` and on whether `gappy` is null."""
    row_id = F.col("id")

    def make_noise(salt):
        return F.pmod(F.xxhash64(row_id, F.lit(salt)), F.lit(100)) / 100

    return spark.range(600).withColumns(
        {
            "strong": row_id % 4,
            "gappy": F.when(row_id % 5 != 0, row_id % 3 - 1),
            "noise": make_noise(1),
            "constant": F.lit(1),
            "y": (row_id % 4) * 2
            + F.when(row_id % 5 == 0, 3).otherwise(0)
            + make_noise(2),
        }
    )


@pytest.fixture(scope="module")
def model(rows):
    return TreeModel.fit(rows, SPEC, TINY_TREE_SETTINGS)


def test_computes_error_metrics(spark):
    scored_df = create_local_df(
        spark, [(1, 1), (2, 4), (3, 2), (None, 9)], "y double, predicted double"
    )
    [row] = compute_error_metrics(
        with_residual(scored_df, "y"), rivals={"two": 2.0}
    ).collect()
    assert (row.n, row.mae) == (3, 1)
    assert (row.rmse**2, row.two_rmse**2, row.mean_error) == pytest.approx(
        (5 / 3, 2 / 3, -1 / 3)
    )


def test_null_predictors_are_retained_and_carry_signal(model, rows):
    means = dict(
        model.predict(rows).groupBy(F.isnull("gappy")).avg("predicted").collect()
    )
    assert model.n_rows == model.evaluate(rows).n == 600
    assert means[True] > means[False] + 2


def test_predictors_are_matched_by_name(model, rows):
    reordered_df = model.predict(rows.select(*reversed(rows.columns)))
    assert_same_rows(
        reordered_df.select(*rows.columns, "predicted"), model.predict(rows)
    )
    with pytest.raises(SchemaError, match="noise"):
        model.predict(rows.drop("noise"))


def test_fit_is_independent_of_partitioning_and_row_order(rows):
    subsample_settings = replace(TINY_TREE_SETTINGS, row_share=0.6, feature_share=0.7)
    original_model, repartitioned_model = (
        TreeModel.fit(df, SPEC, subsample_settings)
        for df in (rows, rows.repartition(5).orderBy("noise"))
    )
    assert_same_rows(original_model.predict(rows), repartitioned_model.predict(rows))


def test_learning_rate_of_one_applies_no_shrinkage(spark):
    df = spark.range(4).selectExpr(
        "id", "id % 2 AS a", "id DIV 2 AS b", "double(id) AS y"
    )
    stump_settings = TreeSettings(
        max_trees=2, max_depth=1, learning_rate=1.0, min_leaf_rows=1
    )
    assert (
        TreeModel.fit(df, ModelSpec("y", ("a", "b"), ("id",)), stump_settings)
        .evaluate(df)
        .rmse
        == 0
    )


def test_model_fit_on_empty_input_predicts_zero(rows):
    model = TreeModel.fit(rows.filter(F.lit(False)), SPEC, TINY_TREE_SETTINGS)
    assert model.predict(rows).select("predicted").distinct().collect() == [(0.0,)]


def test_saved_model_round_trips_and_loads_as_pipeline_model(
    spark, model, rows, tmp_path
):
    path = str(tmp_path / "model")
    for _ in range(2):
        model.save(spark, path)
    loaded = TreeModel.load(spark, path)
    assert replace(loaded, pipeline=None) == replace(model, pipeline=None)
    assert_same_rows(loaded.predict(rows), model.predict(rows))
    pipeline_scored_df = (
        PipelineModel.load(path).transform(rows).select(*rows.columns, "predicted")
    )
    assert_same_rows(pipeline_scored_df, model.predict(rows))
    with pytest.raises(FileExistsError):
        model.save(spark, str(tmp_path))


def test_gain_shares_match_actual_loss_reduction(spark, rows):
    stump_model = TreeModel.fit(rows, SPEC, replace(TINY_TREE_SETTINGS, max_depth=1))
    variance = rows.agg(F.var_pop("y")).first()[0]
    losses = [variance, *(rmse**2 for rmse in stump_model.error_curve(rows))]
    split_features = [
        SPEC.predictors[tree.featureImportances.indices[0]]
        for tree in stump_model.trees.trees
    ]
    gains = dict.fromkeys(SPEC.predictors, 0.0)
    for name, (before, after) in zip(split_features, pairwise(losses), strict=True):
        gains[name] += before - after

    importances = {
        row.feature: row for row in predictor_importance(spark, stump_model).collect()
    }
    for name, gain in gains.items():
        assert importances[name].gain_share == pytest.approx(
            gain / (variance - losses[-1])
        )
        assert importances[name].n_splits == split_features.count(name)
    ranked_features = sorted(
        {"strong", "gappy"}, key=split_features.count, reverse=True
    )
    assert list(importances) == [*ranked_features, "constant", "noise"]
    assert [row.split_rank for row in importances.values()] == [1, 2, 3, 4]


def test_truncated_model_matches_model_fit_with_same_tree_count(
    spark, model, rows, tmp_path
):
    retrained = TreeModel.fit(rows, SPEC, replace(TINY_TREE_SETTINGS, max_trees=2))
    truncated = model.first_trees(2)
    truncated.save(spark, str(tmp_path))
    assert_same_rows(
        TreeModel.load(spark, str(tmp_path)).predict(rows), retrained.predict(rows)
    )
    assert_same_rows(
        predictor_importance(spark, truncated), predictor_importance(spark, retrained)
    )
    assert truncated.error_curve(rows) == pytest.approx(model.error_curve(rows)[:2])
    with pytest.raises(ValueError, match="4 trees"):
        model.first_trees(4)


def test_partial_dependence_matches_brute_force_scoring(model, rows):
    grid = typical_values(rows, ["strong", "gappy", "constant"])
    assert grid == {"strong": [0, 1, 2, 3], "gappy": [-1, 0, 1], "constant": [1]}
    expected = [
        (
            name,
            value,
            600,
            model.evaluate(rows.withColumn(name, F.lit(value))).mean_predicted,
        )
        for name, values in grid.items()
        for value in values
    ]
    actual = partial_dependence(model, rows, grid)
    assert_same_rows(
        actual, create_local_df(rows.sparkSession, expected, actual.schema.toDDL())
    )


def test_error_margins_depend_on_forecast_magnitude(spark):
    low_demand = [(0.5, residual) for residual in (-1, 0, 2)] * 100
    high_demand = [(9, residual) for residual in (3, 8)] * 15
    edge_cases = [(99, 50), (9, None)]
    scored_df = create_local_df(
        spark,
        low_demand + high_demand + edge_cases,
        "predicted double, residual double",
    )
    intervals_df = ErrorMargins.fit(scored_df, coverage=0.6).apply(
        scored_df.select("predicted").distinct()
    )
    assert collect_sorted_rows(intervals_df) == [
        (0.5, -0.5, 2.5),
        (9, 9, 17),
        (99, 98, 101),
    ]


def test_settings_round_trip(spark, tmp_path):
    TUNED.save(spark, str(tmp_path / "settings"))
    assert TreeSettings.load(spark, str(tmp_path / "settings")) == TUNED


def test_seeded_model_is_independent_of_parallelism(spark, monkeypatch):
    df = spark.range(260_000).selectExpr(
        "id", "sin(id) AS x", "sin(id) + cos(3 * id) AS y"
    )
    settings = TreeSettings(max_trees=2, max_depth=2, row_share=0.5, max_bins=16)

    def fit_and_predict(n_cores):
        monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", n_cores)
        model = TreeModel.fit(
            df.coalesce(n_cores), ModelSpec("y", ("x",), ("id",)), settings
        )
        return model.predict(df).toArrow()

    assert_same_rows(fit_and_predict(4), fit_and_predict(8))
