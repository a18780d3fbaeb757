"""Tests for the model jobs' executor disk usage and how often they shuffle the sales data."""

import time
from datetime import date, timedelta
from pathlib import Path

import pytest

from shelfcast.models import binned_fit
from shelfcast.models.settings import ModelSpec, TreeSettings
from shelfcast.models.trees import TreeModel
from shelfcast.plans.exploration import study
from shelfcast.plans.features import feature_table
from shelfcast.runtime import MIN_SLICE_ROWS, MLLIB_ROWS
from tests.comparing import assert_same_rows
from tests.made_up import make_sale, write_tables


@pytest.fixture
def data_dir(tmp_path):
    days = [date(2019, 12, 1) + timedelta(n % 90) for n in range(200)]
    sales = [
        make_sale(n, day, item_id=n % 7, item_cnt_day=float(n % 5))
        for n, day in enumerate(days)
    ]
    return write_tables(tmp_path, shop_sales=sales)


@pytest.fixture
def new_shuffles(spark):
    """Return a function listing shuffle files new since its last call that survive Spark's cleanup."""
    local_dirs = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().getLocalDiskDirs()
    )
    local_paths = list(map(Path, local_dirs))
    seen_files = set()

    def list_new_files():
        return {
            file for path in local_paths for file in path.glob("*/shuffle_*.data")
        } - seen_files

    def poll_remaining_files(timeout_seconds=5):
        deadline = time.monotonic() + timeout_seconds
        while (files := list_new_files()) and time.monotonic() < deadline:
            time.sleep(0.1)
        seen_files.update(files)
        return files

    poll_remaining_files(0)
    return poll_remaining_files


@pytest.fixture
def left_by_feature_writes(spark, new_shuffles, monkeypatch, configure):
    """Record the shuffle files remaining after each write of a table with lag features."""
    configure("spark.shelfcast.concurrentActions", "1")
    writer_cls = type(spark.range(1).write)
    remaining_files = []
    original_parquet = writer_cls.parquet

    def parquet_spy(self, *args, **kwargs):
        new_shuffles(0)
        original_parquet(self, *args, **kwargs)
        if "lag_1" in self._df.columns:
            remaining_files.append(new_shuffles())

    monkeypatch.setattr(writer_cls, "parquet", parquet_spy)
    return remaining_files


def test_study_cleans_up_feature_shuffle_files(
    spark, data_dir, left_by_feature_writes, monkeypatch
):
    monkeypatch.setattr(study, "write_reports", lambda *_, **__: {})
    monkeypatch.setattr(study, "_try_model", lambda *_: {})
    study._write_feature_reports(
        study.clean_stage(spark, data_dir), 25, f"{data_dir}/study", study.QUICK
    )
    assert left_by_feature_writes == [set()]


def test_wide_tree_level_cleans_up_histogram_shuffle_files(
    spark, new_shuffles, monkeypatch, configure
):
    original_find_splits = binned_fit._TreeGrower._splits_in_tasks
    remaining_files = []

    def find_splits_spy(*args):
        new_shuffles(0)
        splits = original_find_splits(*args)
        remaining_files.append(new_shuffles())
        return splits

    configure(MLLIB_ROWS.key, "0")
    monkeypatch.setattr(binned_fit, "_DRIVER_CELLS", 0)
    monkeypatch.setattr(binned_fit._TreeGrower, "_splits_in_tasks", find_splits_spy)
    df = spark.range(400).selectExpr("id", "id % 4 AS x", "double(id % 4) AS y")
    spec = ModelSpec("y", ("x",), ("id",))
    settings = TreeSettings(max_trees=1, max_depth=2)
    assert TreeModel.fit(df, spec, settings).evaluate(df).rmse == 0
    assert remaining_files == [set(), set()]


def test_materialized_feature_stage_cleans_up_shuffle_files(
    spark, data_dir, left_by_feature_writes
):
    feature_table.build_feature_table(spark, data_dir)
    assert left_by_feature_writes == [set()]


def test_features_in_scratch_storage_are_sorted_once(
    spark, data_dir, monkeypatch, configure
):
    dataframe_cls, plans = type(spark.range(1)), []
    original_collect = dataframe_cls.collect

    def collect_spy(df):
        if "rolling_mean_3" in df.columns:
            plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        return original_collect(df)

    configure(MIN_SLICE_ROWS.key, "2")
    with monkeypatch.context() as patch:
        patch.setattr(dataframe_cls, "collect", collect_spy)
        features = feature_table.feature_stage(spark, data_dir)
    assert plans and not any("Window" in plan for plan in plans)
    assert_same_rows(features, feature_table.build_feature_table(spark, data_dir))
