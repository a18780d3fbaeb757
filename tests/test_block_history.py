"""Compare sales history computed in columnar blocks (for large inputs) with window functions."""

import random
from contextlib import ExitStack
from datetime import date, timedelta

import pytest

from shelfcast.operators.features import HistorySpec, SalesInTime, with_sales_history
from shelfcast.plans.features.feature_table import feature_stage
from shelfcast.runtime import MIN_SLICE_ROWS, in_scratch, create_local_df
from tests.comparing import assert_same_rows

BLOCK_ROWS_KEY = "spark.shelfcast.blockRows"
CLEAN_SALES_SCHEMA = (
    "row_id bigint, sale_date date, item_id bigint, item_cnt_day double, "
    "days_with_0_balance double, item_category_id bigint, item_category int"
)


def get_optimized_plan(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def clean_sales(spark, n_copies):
    """Build sales with a hot item (half of the sales), nulls and duplicates from join fan-out."""
    rng, rows = random.Random(0), []
    dates = [None, *(date(2020, 1, 1) + timedelta(n) for n in range(9))]
    for row_id in range(400):
        item_id = rng.choice([3] * 9 + [None, *range(8)])
        sale = (
            row_id,
            rng.choice(dates),
            item_id,
            rng.choice([None, -1.0, 0.0, 1.0, 2.0, 7.0]),
        )
        fan_out = n_copies if row_id == 7 else rng.choice([1, 1, 1, 2])
        rows += [
            (*sale, rng.choice([None, 2.0]), 1, rng.randrange(2))
            for _ in range(fan_out)
        ]
    return in_scratch(create_local_df(spark, rows, CLEAN_SALES_SCHEMA).repartition(2))


@pytest.mark.parametrize(
    "history, block_rows, n_copies",
    [
        (HistorySpec(), 60, 1),
        (HistorySpec((2, 9), (1, 2, 8)), 4, 1),
        (HistorySpec((1,), ()), 50, 200),
    ],
)
def test_block_history_matches_window_functions(
    spark, configure, history, block_rows, n_copies
):
    configure(MIN_SLICE_ROWS.key, "100")
    sales = SalesInTime.of(clean_sales(spark, n_copies))
    plans = []
    expected_df = with_sales_history(sales, "table", history, in_scratch)

    def record_plan_and_materialize(df):
        plans.append(get_optimized_plan(df))
        return in_scratch(df)

    configure(BLOCK_ROWS_KEY, str(block_rows))
    actual_df = with_sales_history(sales, "table", history, record_plan_and_materialize)
    assert actual_df.dtypes == expected_df.dtypes
    assert_same_rows(actual_df, expected_df)
    assert len(plans) == 1 and "Window" not in plans[0]


def test_block_history_produces_same_feature_table(spark, awkward_dir, configure):
    expected_df = feature_stage(spark, awkward_dir)
    configure(BLOCK_ROWS_KEY, "10")
    assert_same_rows(feature_stage(spark, awkward_dir), expected_df)
    with ExitStack() as cache_scope:
        cached_df = feature_stage(spark, awkward_dir, until=cache_scope)
        assert "InMemoryRelation" in get_optimized_plan(cached_df.select("row_pos"))
        assert_same_rows(cached_df, expected_df)
    assert "InMemoryRelation" not in get_optimized_plan(cached_df.select("row_pos"))
