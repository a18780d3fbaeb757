import shutil
from dataclasses import replace

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from shelfcast.definitions import load_sql_definition
from shelfcast.models.settings import TreeSettings
from shelfcast.plans.forecasting import delivery
from shelfcast.plans.forecasting.comparison import compare_forecast_methods
from shelfcast.plans.forecasting.daily_model import (
    backtest_last_month,
    forecast_with_defaults,
)
from shelfcast.plans.forecasting.end_to_end import run_raw_to_forecast, run_stages
from shelfcast.plans.forecasting.monthly_model import (
    forecast_next_month,
    rolling_month_backtest,
    write_naive_submission,
)
from shelfcast.plans.forecasting.ranges import forecast_with_ranges
from shelfcast.sources.stages import write_stage
from shelfcast.sources.tables import SchemaError, read_requests
from tests.comparing import assert_same_rows, approx_rmse, run_duckdb_sql
from tests.made_up import make_edge_case_tables, write_tables

TINY_TREE_SETTINGS = TreeSettings(max_trees=2, max_depth=3)


def read_submission(output_dir):
    return pd.concat(map(pd.read_csv, (output_dir / "submission").glob("part-*.csv")))


def test_backtest_scores_every_sale_in_last_month(spark, stages_dir, features):
    scored = backtest_last_month(spark, stages_dir).toPandas().sort_values("row_pos")
    train = features[features.split != "test"]
    test = features[features.split == "test"]
    assert list(scored.row_pos) == list(test.row_pos)
    assert list(scored.actual) == list(test.item_cnt_day)
    [(rmse, mae, baseline)] = (
        scored[["rmse", "mae", "baseline_rmse"]].drop_duplicates().to_numpy()
    )
    assert rmse == approx_rmse(scored.actual - scored.predicted)
    assert mae == pytest.approx((scored.actual - scored.predicted).abs().mean())
    assert rmse < baseline == approx_rmse(test.item_cnt_day - train.item_cnt_day.mean())


def test_holdout_labels_do_not_leak_into_backtest_model(spark, stages_dir, tmp_path):
    features_df = spark.read.parquet(f"{stages_dir}/features")
    inflated = F.col("item_cnt_day") * F.when(F.col("split") == "test", 100).otherwise(
        1
    )
    write_stage(
        features_df.withColumn("item_cnt_day", inflated), str(tmp_path / "features")
    )
    shutil.copy(f"{stages_dir}/features/_parameters.json", tmp_path / "features")
    original_predictions, perturbed_predictions = (
        backtest_last_month(spark, input_dir, settings=TINY_TREE_SETTINGS).select(
            "row_pos", "predicted"
        )
        for input_dir in (stages_dir, str(tmp_path))
    )
    assert_same_rows(original_predictions, perturbed_predictions)


@pytest.mark.parametrize(
    "job", [forecast_with_defaults, forecast_next_month, forecast_with_ranges]
)
def test_forecast_depends_only_on_requested_period_shop_and_item(
    spark, awkward_dir, tmp_path, job
):
    tables = make_edge_case_tables()
    for request in tables["forecast_requests"]:
        request.update(request_id=-request["request_id"], item_cnt_month=77.0)
    renumbered_dir = write_tables(tmp_path / "in", **tables)

    forecasts = job(
        spark,
        awkward_dir,
        str(tmp_path),
        settings=TINY_TREE_SETTINGS,
        bounds=(0.5, 6.0),
    )
    renumbered = job(
        spark, renumbered_dir, settings=TINY_TREE_SETTINGS, bounds=(0.5, 6.0)
    )
    assert_same_rows(
        renumbered.withColumn("request_id", -F.col("request_id")), forecasts
    )

    submission = read_submission(tmp_path)
    requests = read_requests(spark, awkward_dir).toPandas()
    assert list(submission.columns) == ["ID", "item_cnt_month"]
    assert sorted(submission.ID) == sorted(requests.request_id)
    assert submission.item_cnt_month.between(0.5, 6.0).all()
    joined = requests.iloc[:, :4].merge(submission, left_on="request_id", right_on="ID")
    by_request_key = joined.groupby(
        ["date_block_num", "shop_id", "item_id"], dropna=False
    )
    assert by_request_key.item_cnt_month.nunique().max() == 1


def test_high_demand_items_get_higher_monthly_forecasts(spark, medium_dir):
    forecasts = forecast_next_month(spark, medium_dir)
    history = run_duckdb_sql(
        load_sql_definition("request_history_features"), medium_dir
    )
    assert_same_rows(
        forecasts.drop("item_cnt_month"), history.select(forecasts.columns[:-1])
    )
    pdf = forecasts.toPandas()
    high_demand = pdf[pdf.rolling_mean_3_months >= 5]
    low_demand = pdf[pdf.rolling_mean_3_months < 1]
    assert high_demand.item_cnt_month.mean() > 3 * low_demand.item_cnt_month.mean()
    assert pdf.item_cnt_month.between(0, 20).all()


def test_prediction_intervals_have_expected_coverage_on_holdout_month(
    spark, medium_dir, tmp_path
):
    holdout = run_duckdb_sql(
        load_sql_definition("monthly_demand_panel"), medium_dir
    ).to_pandas()
    holdout = holdout[holdout.date_block_num == 25].reset_index(names="request_id")
    data_dir = write_tables(
        tmp_path,
        shop_sales=run_duckdb_sql(
            "FROM shop_sales WHERE date_block_num < 25", medium_dir
        ).to_pylist(),
        item_catalog=run_duckdb_sql("FROM item_catalog", medium_dir).to_pylist(),
        forecast_requests=holdout.to_dict("records"),
    )
    scored = (
        forecast_with_ranges(spark, data_dir).toPandas().merge(holdout, on="request_id")
    )
    assert len(scored) == len(holdout)
    assert scored.item_cnt_month.between(scored.low, scored.high).all()
    assert 0.7 < scored.units.clip(0, 20).between(scored.low, scored.high).mean() < 0.9


def test_prediction_intervals_use_point_forecast_from_full_history(spark, awkward_dir):
    point_df, interval_df = (
        job(spark, awkward_dir, settings=TINY_TREE_SETTINGS).select(
            "request_id", "item_cnt_month"
        )
        for job in (forecast_next_month, forecast_with_ranges)
    )
    assert_same_rows(interval_df, point_df)


@pytest.mark.parametrize("answers", [[0], [0, 1, 1], [0, 1, 2]])
def test_submission_requires_exactly_one_forecast_per_request(spark, tmp_path, answers):
    forecasts = spark.range(1).select(
        F.explode(F.lit(answers)).alias("request_id"),
        F.lit(1.0).alias("item_cnt_month"),
    )
    with pytest.raises(ValueError, match="exactly one"):
        delivery.deliver_forecast(
            forecasts, spark.range(2).toDF("request_id"), str(tmp_path)
        )
    assert not (tmp_path / "submission").exists()


def test_rolling_backtest_trains_on_prior_months(spark, medium_dir):
    panel = run_duckdb_sql(
        load_sql_definition("monthly_demand_panel"), medium_dir
    ).to_pandas()
    monthly_metrics = rolling_month_backtest(spark, medium_dir).collect()
    assert [row.date_block_num for row in monthly_metrics] == [23, 24, 25]
    for row in monthly_metrics:
        train = panel[panel.date_block_num < row.date_block_num]
        test = panel[panel.date_block_num == row.date_block_num]
        assert (row.n_train, row.n_test) == (len(train), len(test))
        assert row.naive_rmse == approx_rmse(test.units - test.lag_1_months.clip(0, 20))
        assert row.baseline_rmse == approx_rmse(
            test.units - np.clip(train.units.mean(), 0, 20)
        )
        assert row.mae <= row.rmse < row.baseline_rmse


def test_all_methods_are_evaluated_on_same_month(spark, medium_dir):
    panel = run_duckdb_sql(
        load_sql_definition("monthly_demand_panel"), medium_dir
    ).to_pandas()
    holdout = panel[panel.date_block_num == 25]
    metrics = compare_forecast_methods(spark, medium_dir).toPandas().set_index("method")
    assert list(metrics.n) == [len(holdout)] * 4
    baselines = {
        "previous_month": holdout.lag_1_months,
        "three_month_mean": holdout.rolling_mean_3_months,
    }
    for method, forecast in baselines.items():
        assert metrics.rmse[method] == approx_rmse(holdout.units - forecast.clip(0, 20))
    assert metrics.rmse["monthly_model"] < metrics.rmse["daily_model_with_defaults"]


def test_resumed_run_matches_uninterrupted_run(spark, awkward_dir, tmp_path):
    actual = run_raw_to_forecast(spark, awkward_dir, str(tmp_path), TINY_TREE_SETTINGS)
    features_sql = load_sql_definition("feature_table")
    stage_queries = {
        "clean": load_sql_definition("clean_sales"),
        "features": features_sql,
        "backtest": f"FROM ({features_sql}) WHERE split = 'test' AND item_cnt_day IS NOT NULL",
        "forecast": "SELECT *, NULL::DOUBLE AS item_cnt_day FROM forecast_requests",
    }
    expected_sql = " UNION ALL ".join(
        f"""SELECT '{stage}' AS stage, count(*) AS n_rows, count(DISTINCT shop_id) AS n_shops,
            count(DISTINCT item_id) AS n_items, sum(item_cnt_day) AS units,
            stage IN ('clean', 'features') AS reused FROM ({query})"""
        for stage, query in stage_queries.items()
    )
    assert_same_rows(actual, run_duckdb_sql(expected_sql, awkward_dir))
    assert len(read_submission(tmp_path)) == 120


def test_only_completed_and_up_to_date_stages_are_reused(
    spark, awkward_dir, tmp_path, monkeypatch
):
    def run_and_get_reused(**options):
        stages = run_stages(
            spark,
            awkward_dir,
            str(tmp_path),
            **{"settings": TINY_TREE_SETTINGS} | options,
        )
        return {row.stage for row in stages.collect() if row.reused}

    def fail_write(*_):
        raise ConnectionError("stopped for the test")

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(delivery, "write_submission", fail_write)
        run_and_get_reused()
    assert (tmp_path / "forecast" / "_SUCCESS").exists()
    assert run_and_get_reused() == {"clean", "features", "backtest"}
    assert run_and_get_reused(
        last_stage="backtest", settings=replace(TINY_TREE_SETTINGS, seed=1)
    ) == {"clean", "features"}
    assert run_and_get_reused(test_period=24) == {"clean"}


def test_changed_input_rebuilds_dependent_stages(spark, tmp_path):
    data_dir = write_tables(tmp_path / "in", **make_edge_case_tables())

    def run_and_get_rebuilt(**options):
        stages = run_stages(
            spark,
            data_dir,
            str(tmp_path / "out"),
            settings=TINY_TREE_SETTINGS,
            **options,
        )
        return {row.stage: row.n_rows for row in stages.collect() if not row.reused}

    def truncate_table(table, n_rows):
        path = f"{data_dir}/{table}.parquet"
        pq.write_table(pq.read_table(path)[:n_rows], path)

    assert len(run_and_get_rebuilt()) == 4
    original_submission = read_submission(tmp_path / "out").sort_values("ID").to_numpy()
    write_naive_submission(spark, data_dir, str(tmp_path / "out"))
    assert run_and_get_rebuilt() == {"forecast": 120}
    assert read_submission(tmp_path / "out").sort_values(
        "ID"
    ).to_numpy() == pytest.approx(original_submission)
    assert run_and_get_rebuilt() == {}
    truncate_table("forecast_requests", 9)
    assert run_and_get_rebuilt() == {"forecast": 9}
    truncate_table("shop_sales", 0)
    assert run_and_get_rebuilt(last_stage="clean") == {"clean": 0}


def test_input_schemas_are_validated_before_any_stage_runs(spark, tmp_path):
    path = f"{write_tables(tmp_path / 'in')}/forecast_requests.parquet"
    pq.write_table(pq.read_table(path).drop_columns("shop_id"), path)
    with pytest.raises(SchemaError, match="shop_id"):
        run_stages(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_empty_sales_produce_zero_forecasts_and_empty_backtests(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, forecast_requests=make_edge_case_tables()["forecast_requests"]
    )
    for job in (forecast_with_defaults, forecast_next_month, forecast_with_ranges):
        assert [row.item_cnt_month for row in job(spark, data_dir).collect()] == [
            0
        ] * 120
    assert backtest_last_month(spark, data_dir).isEmpty()
    assert rolling_month_backtest(spark, data_dir).isEmpty()
