"""Tests for training jobs: rows and baselines checked against pandas, and holdout accuracy."""

import json
import math

import numpy as np
import pytest

from shelfcast.definitions import load_sql_definition
from shelfcast.models.trees import TreeModel
from shelfcast.operators.splits import filter_split
from shelfcast.plans.exploration.study import exploration_report
from shelfcast.plans.training import ablation, baseline, scoring
from shelfcast.plans.training.inputs import DAILY_MODEL, labelled_features
from shelfcast.sources.tables import read_sales
from tests.comparing import approx_rmse, run_duckdb_sql


def get_split_labels(features, split):
    return features.item_cnt_day[features.split == split]


def make_expanding_window_folds(labels, n_folds):
    fold_size = len(labels) // (n_folds + 1)
    starts = range(len(labels) - n_folds * fold_size, len(labels), fold_size)
    return [
        (labels.iloc[:start], labels.iloc[start : start + fold_size])
        for start in starts
    ]


def stored(spark, path):
    return spark.read.parquet(str(path)).toPandas()


def test_baseline_outperforms_mean_on_every_split(
    spark, stages_dir, features, tmp_path
):
    metrics = baseline.train_baseline_model(spark, stages_dir, str(tmp_path)).collect()
    assert {row.split for row in metrics} == {"train", "val", "test"}
    for row in metrics:
        labels = get_split_labels(features, row.split)
        assert row.n == len(labels)
        assert row.baseline_rmse == approx_rmse(
            labels - get_split_labels(features, "train").mean()
        )
        assert 0 < row.mae <= row.rmse < 0.95 * row.baseline_rmse

    histogram = stored(spark, tmp_path / "baseline" / "test_error_histogram")
    assert (len(histogram), histogram.n.sum()) == (
        30,
        len(get_split_labels(features, "test")),
    )
    gain_shares = stored(
        spark, tmp_path / "baseline" / "predictor_importance"
    ).gain_share
    assert (len(gain_shares), gain_shares.sum()) == (26, pytest.approx(1))


def test_error_analysis_matches_scored_rows(spark, stages_dir, features, tmp_path):
    groups = baseline.model_error_analysis(spark, stages_dir, str(tmp_path)).collect()
    scored = stored(spark, tmp_path / "test_errors" / "scored_rows").assign(all_id=0)
    assert sorted(scored.row_pos) == list(features.row_pos[features.split == "test"])
    assert len(groups) == scored.shop_id.nunique() + scored.brand_id.nunique() + 1
    for group in groups:
        group_rows = scored[scored[f"{group.group_kind}_id"] == group.group_id]
        assert (group.n, group.rmse) == (
            len(group_rows),
            approx_rmse(group_rows.actual - group_rows.predicted),
        )
        assert group.mean_error == pytest.approx(
            group.mean_actual - group.mean_predicted
        )
        assert group.baseline_rmse == approx_rmse(
            group_rows.actual - get_split_labels(features, "train").mean()
        )
    assert stored(spark, tmp_path / "test_errors" / "profile").n.sum() == 2 * len(
        scored
    )


def test_cross_validation_uses_expanding_folds(spark, stages_dir, features):
    metrics = baseline.cross_validate_stability(spark, stages_dir).toPandas()
    folds = make_expanding_window_folds(get_split_labels(features, "train"), 5)
    for row, (train, val) in zip(metrics.itertuples(), folds, strict=True):
        assert (row.n_train, row.n_val) == (len(train), len(val))
        assert row.baseline_rmse == approx_rmse(val - train.mean())
        assert row.gap == pytest.approx(
            metrics.val_rmse.mean() - metrics.train_rmse.mean()
        )
        assert row.is_stable == (row.gap < 0.05)
    assert metrics.val_rmse.mean() < metrics.baseline_rmse.mean()


def test_importance_ranks_all_twenty_predictors(spark, stages_dir, features):
    importance = baseline.feature_importance(spark, stages_dir).toPandas()
    assert sorted(importance.feature) == sorted(DAILY_MODEL.predictors)
    assert set(importance.n_train) == {len(get_split_labels(features, "train"))}
    assert importance.gain_share.sum() == pytest.approx(1)
    assert ((importance.gain_share > 0) == (importance.n_splits > 0)).all()
    for metric_col, rank_col in [
        ("n_splits", "split_rank"),
        ("gain_share", "gain_rank"),
    ]:
        ranked = importance.sort_values(
            [metric_col, "feature"], ascending=[False, True]
        )
        assert list(ranked[rank_col]) == list(range(1, 21))


def test_discounts_increase_predicted_units(spark, stages_dir, features):
    effects = (
        baseline.feature_effects(spark, stages_dir).toPandas().sort_values("value")
    )
    assert set(effects.n) == {len(get_split_labels(features, "test"))}
    curves = effects.groupby("feature").mean_predicted
    prediction_delta = curves.last() - curves.first()
    assert prediction_delta["promo"] + prediction_delta["size_disc"] > 0
    assert prediction_delta["days_with_0_balance"] <= 0


def test_saved_model_is_truncated_at_best_iteration(
    spark, stages_dir, features, tmp_path
):
    curve = baseline.early_stopping_curve(spark, stages_dir, str(tmp_path)).toPandas()
    [best] = curve[curve.is_best].itertuples()
    assert list(curve.n_trees) == list(range(1, len(curve) + 1))
    assert len(curve) == min(best.max_trees, best.n_trees + best.patience)
    assert curve.train_rmse.is_monotonic_decreasing
    assert best.val_rmse == curve.val_rmse.min() < best.baseline_rmse
    assert best.n_val == len(get_split_labels(features, "val"))

    model = TreeModel.load(spark, str(tmp_path / "early_stopped_model"))
    val_metrics = model.evaluate(
        filter_split(labelled_features(spark, stages_dir), "val")
    )
    assert (model.trees.getNumTrees, val_metrics.rmse) == (
        best.n_trees,
        pytest.approx(best.val_rmse),
    )


def test_ablation_drops_one_feature_group_at_a_time(spark, stages_dir, features):
    variants = (
        ablation.feature_group_ablation(spark, stages_dir)
        .toPandas()
        .set_index("variant")
    )
    feature_counts = {
        "all": 26,
        "no_statistics": 20,
        "no_history": 23,
        "no_promotion": 22,
    }
    assert variants.n_features.to_dict() == feature_counts
    assert set(variants.n_train) == {len(get_split_labels(features, "train"))}
    assert list(variants.rmse_change) == list(
        variants.val_rmse - variants.val_rmse["all"]
    )
    assert variants.val_rmse["all"] < min(
        variants.baseline_rmse["all"], variants.val_rmse["no_promotion"]
    )


def test_both_stock_variants_hold_out_last_20_percent(spark, medium_dir, tmp_path):
    clean = run_duckdb_sql(load_sql_definition("clean_sales"), medium_dir).sort_by(
        [("sale_date", "ascending"), ("row_id", "ascending")]
    )
    labels = clean["item_cnt_day"].drop_null().to_numpy()
    train, test = np.split(labels, [len(labels) - math.ceil(len(labels) / 5)])
    variants = ablation.stock_feature_ablation(
        spark, medium_dir, str(tmp_path)
    ).collect()
    assert [row.variant for row in variants] == ["with_stock", "without_stock"]
    for row in variants:
        assert (row.n_train, row.n_test) == (len(train), len(test))
        assert row.rmse < row.baseline_rmse == approx_rmse(test - train.mean())
    assert "days_with_0_balance" in set(
        stored(spark, tmp_path / "stock_model_importance").feature
    )


def test_saved_model_scores_every_sale(spark, medium_dir, tmp_path):
    scored = scoring.score_with_saved_model(spark, medium_dir, str(tmp_path)).toPandas()
    assert (
        len(scored) == scored.row_id.nunique() == read_sales(spark, medium_dir).count()
    )
    assert np.isfinite(scored.predicted).all()
    np.testing.assert_array_equal(scored.residual, scored.actual - scored.predicted)
    holdout = scored[scored.date_block_num >= 24]
    train_mean = scored.actual[scored.date_block_num < 24].mean()
    assert (holdout.residual**2).mean() < ((holdout.actual - train_mean) ** 2).mean()
    assert TreeModel.load(
        spark, str(tmp_path / "sale_model")
    ).mean_label == pytest.approx(train_mean)


def test_exploration_report_holds_out_latest_month(spark, stages_dir, tmp_path):
    findings = exploration_report(spark, stages_dir, str(tmp_path)).toPandas()
    metrics = findings.set_index(
        ["section", "subject", "metric"], verify_integrity=True
    ).value
    months = findings.subject[findings.section == "monthly_units"].astype(int)
    assert sorted(months) == list(range(25))
    assert metrics["split_ranges", "test", "first_period"] == 25
    test_metrics = metrics.sort_index()["holdout_errors", "test"]
    assert test_metrics.rmse < test_metrics.baseline_rmse
    assert set(findings.section) < {
        path.name for path in (tmp_path / "exploration").iterdir()
    }

    candidates = stored(spark, tmp_path / "exploration" / "candidate_features")
    non_test_rows = candidates[candidates.split != "test"].drop(
        columns=["row_id", "row_pos"]
    )
    correlations = non_test_rows.corr(numeric_only=True).stack()
    strong_correlations = {
        f"{a} ~ {b}": r for (a, b), r in correlations.items() if a < b and r > 0.8
    }
    assert metrics["strong_correlations", :, "r"].to_dict() == pytest.approx(
        strong_correlations
    )


@pytest.mark.parametrize(
    ("job", "n_rows"),
    [
        (baseline.train_baseline_model, 0),
        (baseline.model_error_analysis, 0),
        (baseline.cross_validate_stability, 0),
        (baseline.early_stopping_curve, 0),
        (baseline.feature_importance, 20),
        (baseline.feature_effects, 0),
        (ablation.feature_group_ablation, 4),
        (ablation.stock_feature_ablation, 2),
        (scoring.score_with_saved_model, 0),
    ],
)
def test_jobs_handle_empty_tables(spark, empty_dir, job, n_rows):
    assert job(spark, empty_dir).count() == n_rows
