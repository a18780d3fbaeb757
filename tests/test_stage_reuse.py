"""Tests for stage table partitioning, stored parameters and compatibility checks."""

import pyarrow.parquet as pq
import pytest

from shelfcast.models.settings import TreeSettings
from shelfcast.plans.cleaning.clean_table import build_clean_sales, clean_stage
from shelfcast.plans.features.feature_table import (
    build_feature_table,
    build_feature_table_by_item,
    feature_stage,
)
from shelfcast.plans.forecasting.daily_model import backtest_last_month
from shelfcast.plans.training.baseline import feature_importance
from shelfcast.sources.stages import MismatchedStageError
from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.made_up import make_sale, write_tables

TINY_TREE_SETTINGS = TreeSettings(max_trees=1, max_depth=2)


@pytest.mark.parametrize("stage", [clean_stage, feature_stage])
def test_month_filter_prunes_partitions(spark, stages_dir, capsys, stage):
    stage(spark, stages_dir).filter("date_block_num = 25").explain("formatted")
    [partition_filters] = [
        line
        for line in capsys.readouterr().out.splitlines()
        if "PartitionFilters" in line
    ]
    assert "date_block_num" in partition_filters and "= 25" in partition_filters


def test_skewed_month_is_written_by_multiple_tasks(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, shop_sales=[make_sale(row_id) for row_id in range(4000)]
    )
    build_clean_sales(spark, data_dir, data_dir)
    row_counts = [
        pq.read_metadata(file).num_rows
        for file in tmp_path.glob("clean/*=16/*.parquet")
    ]
    assert (
        sum(row_counts) == 4000
        and max(row_counts) <= 2 * 4000 / spark.sparkContext.defaultParallelism
    )


@pytest.mark.parametrize("sales", [[], [make_sale(1, date_block_num=None)]])
def test_stages_without_periods_round_trip(spark, tmp_path, sales):
    data_dir = write_tables(tmp_path, shop_sales=sales)
    assert_same_rows(
        build_clean_sales(spark, data_dir, data_dir), clean_stage(spark, data_dir)
    )
    assert_same_rows(
        build_feature_table(spark, data_dir, data_dir), feature_stage(spark, data_dir)
    )


def test_rejects_stage_with_mismatched_periods(spark, stages_dir):
    with pytest.raises(MismatchedStageError, match="test_period"):
        backtest_last_month(spark, stages_dir, test_period=26)


def test_custom_lags_and_mean_scopes_apply_only_when_requested(spark, tmp_path):
    sales = [make_sale(n, item_id=n % 2, item_cnt_day=float(n)) for n in range(1, 9)]
    data_dir = write_tables(tmp_path, shop_sales=sales)
    build_feature_table(spark, data_dir, data_dir, lags=[3], windows=[1, 4])
    by_item = build_feature_table_by_item(spark, data_dir, data_dir)
    assert_same_rows(feature_stage(spark, f"{data_dir}/features_by_item"), by_item)

    history = feature_stage(spark, data_dir).select(
        "rolling_mean_1", "rolling_mean_4", "lag_3"
    )
    assert list(zip(*collect_sorted_rows(history))) == [
        (0, 0, 1, 2, 3, 4, 5, 6),
        (0, 0, 0, 0, 0, 2.5, 3.5, 4.5),
        (0, 0, 0, 0, 0, 0, 1, 2),
    ]
    predictors = {
        row.feature
        for row in feature_importance(spark, data_dir, TINY_TREE_SETTINGS).collect()
    }
    assert {name for name in predictors if name.startswith(("lag", "rolling"))} == set(
        history.columns
    )
