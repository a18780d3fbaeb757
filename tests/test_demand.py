"""Tests for the demand and readiness reports, using small tables with hand-computed results."""

from datetime import date

import pytest

from shelfcast.plans.quality.readiness import measure_drift, request_coverage
from shelfcast.plans.reports.demand import (
    price_response_by_category,
    stockout_lost_sales,
)
from shelfcast.schemas import STOCK_GAPS
from tests.comparing import collect_sorted_rows
from tests.made_up import make_sale, write_tables

TEST_DAY = date(2020, 2, 3)


def test_price_elasticity_ignores_between_item_variation(spark, tmp_path):
    # Halving the price quadruples each item's sales, even though the expensive item sells the most.
    informative_rows = [
        (1, 10, 0, 1),
        (1, 10, 5, 4),
        (2, 900, 0, 50),
        (2, 450, None, 200),
    ]
    excluded_rows = [
        (3, 7, 0, 1),
        (3, 7, 0, 9),
        (1, 8, 0, -1),
        (1, 8, 8, 3),
        (None, 4, 0, 2),
    ]
    sales = [
        make_sale(
            n, item_id=item, item_price=price, discamount=discount, item_cnt_day=units
        )
        for n, (item, price, discount, units) in enumerate(
            informative_rows + excluded_rows
        )
    ]
    actual = price_response_by_category(spark, write_tables(tmp_path, shop_sales=sales))
    assert collect_sorted_rows(actual) == [(-1, 2, 4, pytest.approx(-2))]


def test_lost_sales_are_estimated_from_in_stock_sales_rate(spark, tmp_path):
    sales = [
        make_sale(1, date(2019, 1, 9), item_cnt_day=20),
        make_sale(2, date(2019, 3, 9), item_cnt_day=11),
    ]
    stockouts = [(1, 1, 2, 2019, "99"), (1, 1, 2, 2019, "5"), (1, 1, 13, 2019, "4")]
    stockouts += [(1, 2, 4, 2019, "30"), (1, 3, 4, 2019, "n/a")]
    stock_rows = [
        dict(zip(STOCK_GAPS.names, stockout, strict=True)) for stockout in stockouts
    ]
    actual = stockout_lost_sales(
        spark, write_tables(tmp_path, shop_sales=sales, stock_gaps=stock_rows)
    )
    assert collect_sorted_rows(actual) == [
        (1, 1, 31.0, 28, 62, 14.0),
        (1, 2, 0.0, 30, 0, None),
    ]


def test_requests_are_classified_by_prior_sales_only(spark, tmp_path):
    sales = [make_sale(1, TEST_DAY), make_sale(2, shop_id=2, item_id=2)]
    expected = [
        (26, 1, 1, "active"),
        (29, 1, 1, "dormant"),
        (26, 2, 2, "dormant"),
        (26, 1, 2, "new_pair"),
        (26, 1, 3, "new_item"),
        (25, 1, 1, "new_shop"),
        (None, 1, 1, "incomplete"),
    ]
    requests = [
        {"request_id": n, "date_block_num": period, "shop_id": shop, "item_id": item}
        for n, (period, shop, item, _) in enumerate(expected)
    ]
    data_dir = write_tables(tmp_path, shop_sales=sales, forecast_requests=requests)
    assert [
        row[1:] for row in collect_sorted_rows(request_coverage(spark, data_dir))
    ] == expected


def test_drift_detects_distribution_shift_with_unchanged_mean(spark, tmp_path):
    earlier = [make_sale(n, item_cnt_day=2) for n in range(4)]
    recent = [
        make_sale(n, TEST_DAY, item_cnt_day=n - 4, item_price=1, size_disc=None)
        for n in (5, 7)
    ]
    actual = measure_drift(spark, write_tables(tmp_path, shop_sales=earlier + recent))
    drift = {row.column_name: row for row in actual.collect()}
    assert tuple(drift["item_cnt_day"])[1:] == (4, 2, 2.0, 2.0, 0.5)
    distances = [
        drift[name].distance for name in ("item_price", "discamount", "size_disc")
    ]
    assert distances == [1.0, 0.0, None]
