"""Test skew handling when join fan-out makes one sale a large fraction of the clean table."""

from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from shelfcast.definitions import load_sql_definition
from shelfcast.operators.features import SalesInTime
from shelfcast.plans.cleaning.clean_table import build_clean_sales, clean_stage
from shelfcast.plans.features.feature_table import build_feature_table
from shelfcast.runtime import MIN_SLICE_ROWS
from shelfcast.schemas import TIME_ORDER
from tests.comparing import assert_same_rows, run_duckdb_sql
from tests.made_up import make_sale, write_tables

N_OTHERS = N_COPIES = 1_500


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    unique_sales = [
        make_sale(
            n,
            date(2019, 4, 1) + timedelta(n % 70),
            item_id=n % 5,
            item_cnt_day=n % 7 or None,
        )
        for n in range(N_OTHERS)
    ]
    join_key = {"store": 9, "itemid": 1, "stock_month": 5, "stock_year": 2019}
    raw_stockout_days = ["3"] * (N_COPIES - 3) + ["1", "12", None]
    tables_dir = write_tables(
        tmp_path_factory.mktemp("repeated"),
        shop_sales=[*unique_sales, make_sale(N_OTHERS, shop_id=9, item_cnt_day=40.0)],
        stock_gaps=[
            join_key | {"days_with_0_balance": days} for days in raw_stockout_days
        ],
    )
    build_clean_sales(spark, tables_dir, tables_dir)
    return tables_dir


@pytest.fixture(autouse=True)
def small_slices(configure):
    configure(MIN_SLICE_ROWS.key, "50")


def test_duplicates_are_spread_across_partitions(spark, data_dir, configure):
    configure("spark.sql.adaptive.enabled", "false")
    numbered_df = (
        SalesInTime.of(clean_stage(spark, data_dir))
        .ordered()
        .with_position("row_pos")
        .rows
    )
    partitions_pdf = numbered_df.select(
        "row_pos", F.spark_partition_id().alias("task")
    ).toPandas()
    assert sorted(partitions_pdf.row_pos) == list(range(N_OTHERS + N_COPIES))
    assert partitions_pdf.task.value_counts().max() < len(partitions_pdf) / 3


def test_unique_sales_use_default_sort_key(spark, data_dir):
    unique_sales_df = clean_stage(spark, data_dir).where(F.col("row_id") < N_OTHERS)
    assert SalesInTime.of(unique_sales_df).order_by == TIME_ORDER


@pytest.mark.parametrize(
    ("scope", "statement"),
    [("table", "feature_table"), ("item", "feature_table_by_item")],
)
def test_history_features_match_sql_when_duplicates_span_slices(
    spark, data_dir, scope, statement
):
    actual = build_feature_table(spark, data_dir, mean_scope=scope)
    assert_same_rows(actual, run_duckdb_sql(load_sql_definition(statement), data_dir))
