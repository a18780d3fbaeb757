"""Tests on small tables with hand-computed expected results."""

import math
from datetime import date, timedelta

import pytest

from shelfcast.plans.cleaning.returns import net_returns
from shelfcast.plans.evaluation.yardsticks import compare_simple_predictors
from shelfcast.plans.features.monthly import monthly_demand_panel
from shelfcast.plans.forecasting.monthly_model import recursive_quarter_forecast
from shelfcast.plans.quality.audits import missing_after_joins, repeated_key_audit
from shelfcast.plans.reports.peaks import sales_peaks
from shelfcast.plans.splits.holdouts import split_range_audit
from shelfcast.sources.tables import read_sales
from tests.comparing import collect_sorted_rows
from tests.made_up import make_sale, write_tables

STOCK_KEY = {"store": 1, "itemid": 1, "stock_month": 5, "stock_year": 2019}


def approx_rows(rows):
    return [pytest.approx(row) for row in rows]


def test_quarter_forecast_uses_clipped_predictions_as_lags(spark, tmp_path):
    monthly_units = {
        date(2019, 11, 1): 99.0,
        date(2019, 12, 1): 66.0,
        date(2020, 2, 1): 3.0,
    }
    data_dir = write_tables(
        tmp_path,
        shop_sales=[
            make_sale(day.month, day, item_cnt_day=units)
            for day, units in monthly_units.items()
        ],
        forecast_requests=[
            {"request_id": 7, "shop_id": 1, "item_id": 1},
            {"request_id": 8},
        ],
    )
    # (66 + 0 + 3) / 3 is clipped to 20, followed by (0 + 3 + 20) / 3 and (3 + 20 + 23 / 3) / 3.
    expected = [(7, 1, 26, 20), (7, 2, 27, 23 / 3), (7, 3, 28, 92 / 9)]
    expected += [(8, 1, 26, 0), (8, 2, 27, 0), (8, 3, 28, 0)]
    assert collect_sorted_rows(
        recursive_quarter_forecast(spark, data_dir)
    ) == approx_rows(expected)


def test_monthly_panel_fills_missing_months_after_first_sale(spark, tmp_path):
    sales = [
        make_sale(1, date(2018, 11, 3), item_cnt_day=4.0),
        make_sale(2, date(2018, 11, 9), item_cnt_day=-1.0),
        make_sale(3, date(2019, 1, 5), item_cnt_day=6.0),
        make_sale(4, date(2019, 2, 1), item_id=2, item_cnt_day=None),
        make_sale(5, date(2019, 9, 1), shop_id=None),
    ]
    assert collect_sorted_rows(
        monthly_demand_panel(spark, write_tables(tmp_path, shop_sales=sales))
    ) == [
        (1, 1, 10, 11, 3, 0, 0, 0),
        (1, 1, 11, 12, 0, 3, 0, 1),
        (1, 1, 12, 1, 6, 0, 3, 1),
        (1, 1, 13, 2, 0, 6, 0, 3),
        (1, 2, 13, 2, 0, 0, 0, 0),
    ]


def test_missing_after_joins_counts_fan_out_and_unmatched_rows(spark, tmp_path):
    catalog_rows = [("1", 5, "a"), ("1", None, "b"), ("1", None, None), ("02", 5, "a")]
    data_dir = write_tables(
        tmp_path,
        shop_sales=[make_sale(1), make_sale(2, shop_id=2), make_sale(3, item_id=2)],
        stock_gaps=[
            STOCK_KEY | {"days_with_0_balance": days} for days in ("n/a", None)
        ],
        item_catalog=[
            dict(zip(["item_id", "item_category_id", "item_category"], row))
            for row in catalog_rows
        ],
    )
    # The three sales fan out to 2 x 3, 1 x 3 and 1 x 1 rows.
    assert collect_sorted_rows(missing_after_joins(spark, data_dir)) == [
        ("days_with_0_balance", 3, 10, 4, 7, 70),
        ("item_category", 3, 10, 1, 4, 40),
        ("item_category_id", 3, 10, 1, 7, 70),
    ]


def test_duplicate_keys_conflict_only_when_values_differ(spark, tmp_path):
    duplicates = [make_sale(1), make_sale(2), make_sale(3)]
    data_dir = write_tables(
        tmp_path,
        shop_sales=[
            *duplicates,
            make_sale(4, item_id=2),
            make_sale(5, item_id=2, promo=None),
            make_sale(6, item_id=None),
        ],
        stock_gaps=[STOCK_KEY, STOCK_KEY],
        item_catalog=[{"item_id": "1", "item_category": name} for name in "aA"]
        + [{"item_id": " 1"}],
    )
    assert collect_sorted_rows(repeated_key_audit(spark, data_dir)) == [
        ("forecast_requests", 0, 0, 0, 0, 0, 0),
        ("item_catalog", 3, 0, 2, 1, 1, 2),
        ("shop_sales", 6, 1, 2, 2, 1, 3),
        ("stock_gaps", 2, 0, 1, 1, 0, 2),
    ]


def test_split_audit_detects_overlap_from_late_booked_sales(spark, tmp_path):
    days = [date(2019, 12, 31), date(2020, 1, 20), date(2020, 2, 2)]
    bookings = [
        (days[0], 23),
        (days[0], 24),
        (days[1], 24),
        (days[1], 25),
        (days[2], 25),
        (days[0], 26),
    ]
    sales = [
        make_sale(n, day, date_block_num=period)
        for n, (day, period) in enumerate(bookings)
    ]
    data_dir = write_tables(
        tmp_path, shop_sales=[*sales, make_sale(9, sale_date=None, date_block_num=2)]
    )
    assert collect_sorted_rows(split_range_audit(spark, data_dir), "first_period") == [
        ("train", 2, 2, 23, days[0], days[0], 0),
        ("val", 2, 24, 24, days[0], days[1], 1),
        ("test", 2, 25, 25, days[1], days[2], 1),
    ]


def test_mean_baselines_on_three_single_row_folds(spark, tmp_path):
    records = [(1, 1, 2.0), (2, 2, 8.0), (1, 3, 2.0), (2, 4, 8.0)]
    sales = [
        make_sale(item, shop_id=shop, item_id=item, item_cnt_day=n)
        for shop, item, n in records
    ]
    actual = compare_simple_predictors(spark, write_tables(tmp_path, shop_sales=sales))
    # The folds' global means are 2, 5 and 4, with errors of 6, 3 and 4. Seen shops have zero error.
    expected = [
        ("brand_mean", (0 + 3 + math.sqrt(8)) / 3, 13 / 3, 13 / 3, False, False),
        ("item_mean", 0, 13 / 3, 13 / 3, False, False),
        ("shop_mean", 0, 2, 2, False, True),
    ]
    assert collect_sorted_rows(actual) == approx_rows(expected)


def test_returns_offset_sales_in_lifo_order(spark, tmp_path, as_if_large):
    units = [-1.0, 3.0, 2.0, None, -3.0, 4.0, -1.0, -7.0, 5.0, 1.0, -2.0]
    sales = [
        make_sale(row_id, item_cnt_day=quantity)
        for row_id, quantity in enumerate(units)
    ]
    sales += [
        make_sale(20, sale_date=None, item_cnt_day=2.0),
        make_sale(21, sale_date=None, item_cnt_day=-1.0),
    ]
    actual = net_returns(spark, write_tables(tmp_path, shop_sales=sales), str(tmp_path))
    *_, net, unmatched = zip(*collect_sorted_rows(actual))
    assert net == (0, 0, 0, None, 0, 0, 0, 0, 4, 0, 0, 2, 0)
    assert unmatched == (1, 0, 0, None, 0, 0, 0, 2, 0, 0, 0, 0, 1)
    net_sales_df = read_sales(spark, str(tmp_path / "net_sales")).select(
        "row_id", "item_cnt_day"
    )
    assert dict(net_sales_df.collect()) == {
        1: 0,
        2: 0,
        3: None,
        5: 0,
        8: 4,
        9: 0,
        20: 2,
    }
    unmatched_df = spark.read.parquet(str(tmp_path / "unmatched_returns"))
    assert collect_sorted_rows(unmatched_df.select("row_id")) == [(0,), (7,), (21,)]


def test_peaks_merge_only_across_consecutive_days(spark, tmp_path):
    days = [date(2019, 1, 1) + timedelta(n) for n in range(40)]
    units = dict.fromkeys(range(27), 2.0) | {
        27: 50.0,
        28: 9.0,
        29: 9.0,
        31: 3.0,
        32: 2.0,
    }
    sales = [
        make_sale(n, days[n], item_cnt_day=quantity, promo=int(n == 29))
        for n, quantity in units.items()
    ]
    actual = sales_peaks(spark, write_tables(tmp_path, shop_sales=sales)).filter(
        "group_kind = 'shop'"
    )
    assert collect_sorted_rows(actual) == [
        ("shop", 1, days[28], days[29], days[28], 18, 4, 9, 0),
        ("shop", 1, days[31], days[31], days[31], 3, 2, 0, 0),
    ]
