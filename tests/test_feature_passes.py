"""Tests for how often feature jobs scan the clean sales, and that fewer scans give the same rows."""

from datetime import date, timedelta

import pytest

from shelfcast.definitions import load_sql_definition
from shelfcast.operators.features import HistorySpec, SalesInTime, with_sales_history
from shelfcast.plans.cleaning.clean_table import build_clean_sales
from shelfcast.plans.exploration.study import (
    feature_correlation_matrix,
    high_correlation_pairs,
)
from shelfcast.plans.features.feature_table import build_feature_table
from shelfcast.runtime import BLOCK_ROWS, MIN_SLICE_ROWS, in_scratch
from tests.comparing import assert_same_rows, run_duckdb_sql
from tests.counting import counted_work
from tests.made_up import make_sale, write_tables
from tests.test_block_history import clean_sales

N_SALES = 900


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    """Write a clean stage skewed toward one item, with a run of null units spanning several slices."""
    sales = [
        make_sale(
            n,
            date(2019, 12, 1) + timedelta(n // 10),
            item_id=n % 2 or n % 14,
            item_cnt_day=None if 200 < n < 600 else n % 11 / 2,
        )
        for n in range(N_SALES)
    ]
    input_dir = write_tables(tmp_path_factory.mktemp("passes"), shop_sales=sales)
    build_clean_sales(spark, input_dir, input_dir)
    return input_dir


def test_feature_table_sorts_large_input_once(spark, data_dir, configure):
    configure(BLOCK_ROWS.key, "100")
    configure(MIN_SLICE_ROWS.key, "100")
    with counted_work(spark) as metrics:
        actual = build_feature_table(spark, data_dir)
    # Three column-pruned scans compute the outlier bounds and slices, and one reads the full rows.
    assert metrics["rows_read"] // N_SALES == 4
    assert_same_rows(
        actual, run_duckdb_sql(load_sql_definition("feature_table"), data_dir)
    )


@pytest.mark.parametrize(("block_rows", "n_passes"), [(100, 4), (N_SALES, 6)])
def test_correlations_count_and_sample_sales_once(
    spark, data_dir, configure, block_rows, n_passes
):
    configure(BLOCK_ROWS.key, str(block_rows))
    configure(MIN_SLICE_ROWS.key, "100")
    with counted_work(spark) as metrics:
        actual = high_correlation_pairs(spark, data_dir).toArrow()
    assert metrics["rows_read"] // N_SALES == n_passes
    assert_same_rows(
        actual, run_duckdb_sql(load_sql_definition("high_correlation_pairs"), data_dir)
    )


@pytest.mark.parametrize(
    "history, block_rows, n_copies",
    [
        (HistorySpec(), 60, 1),
        (HistorySpec((2, 9), (1, 2, 8)), 4, 1),
        (HistorySpec((1,), ()), 50, 200),
    ],
)
def test_unmaterialized_blocks_match_windows_on_nulls_and_duplicates(
    spark, configure, history, block_rows, n_copies
):
    configure(MIN_SLICE_ROWS.key, "100")
    clean_df = clean_sales(spark, n_copies)
    expected = with_sales_history(
        SalesInTime.of(clean_df), "table", history, in_scratch
    )
    configure(BLOCK_ROWS.key, str(block_rows))
    assert_same_rows(
        with_sales_history(SalesInTime.of(clean_df), "table", history), expected
    )


@pytest.mark.parametrize("tables", ["awkward_dir", "empty_dir"])
def test_blockwise_feature_table_matches_sql_on_edge_cases(
    spark, configure, request, tables
):
    configure(BLOCK_ROWS.key, "10")
    input_dir = request.getfixturevalue(tables)
    expected = run_duckdb_sql(load_sql_definition("feature_table"), input_dir)
    assert_same_rows(build_feature_table(spark, input_dir), expected)


@pytest.mark.parametrize("tables", ["awkward_dir", "empty_dir"])
def test_correlations_partitioned_from_one_sample_match_sql_on_edge_cases(
    spark, configure, request, tables
):
    configure(BLOCK_ROWS.key, "100")
    input_dir = request.getfixturevalue(tables)
    expected = run_duckdb_sql(
        load_sql_definition("feature_correlation_matrix"), input_dir
    )
    assert_same_rows(feature_correlation_matrix(spark, input_dir), expected)
