"""Tests for quantiles, outlier fences, correlations and sketches against NumPy and pandas."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from shelfcast.operators.correlation import correlation_matrix, find_correlated_pairs
from shelfcast.operators.distributions import estimate_density, compute_histogram
from shelfcast.operators.outliers import fit_fences, remove_outliers
from shelfcast.operators.profiling import describe_numeric, non_numeric_columns
from shelfcast.operators.sketches import approximate_distinct, approximate_overlap
from shelfcast.plans.cleaning.trimming import approx_outlier_filter
from shelfcast.plans.exploration.measures import approx_monthly_quartiles
from shelfcast.plans.quality.audits import approx_join_key_overlap
from shelfcast.plans.reports.sales import approx_assortment_sizes
from shelfcast.runtime import create_local_df
from shelfcast.schemas import MEASURES
from shelfcast.sources.tables import read_sales
from tests.comparing import collect_sorted_rows


def make_single_column_df(spark, *values):
    return create_local_df(spark, zip(values), "x double")


@pytest.fixture(params=["small", "large"])
def either_plan(request):
    if request.param == "large":
        request.getfixturevalue("as_if_large")


@pytest.fixture(params=["medium_dir", "awkward_dir", "empty_dir"])
def any_dir(request):
    return request.getfixturevalue(request.param)


def table(data_dir, name="shop_sales"):
    return pd.read_parquet(f"{data_dir}/{name}.parquet", dtype_backend="numpy_nullable")


def assert_within_rank_error(estimate, values, quantile):
    assert (values < estimate).sum() <= (quantile + 0.001) * len(values) + 1
    assert (values <= estimate).sum() >= (quantile - 0.001) * len(values) - 1


def test_fences_interpolate_and_reject_nulls(spark, either_plan):
    df = make_single_column_df(spark, 1, 2, 3, 4, 5, 100, None)
    [fence] = fit_fences(df, ["x"])
    assert (fence.q1, fence.q3, fence.low, fence.high) == (2.25, 4.75, -1.5, 8.5)
    assert collect_sorted_rows(df.where(fence.admits())) == [
        (1,),
        (2,),
        (3,),
        (4,),
        (5,),
    ]


def test_zero_iqr_keeps_only_quartile_value(spark):
    assert (
        collect_sorted_rows(
            remove_outliers(make_single_column_df(spark, 0, 0, 0, 0, 7), ["x"])
        )
        == [(0,)] * 4
    )


def test_outlier_filter_drops_all_rows_for_all_null_column(spark):
    assert remove_outliers(make_single_column_df(spark, None, None), ["x"]).isEmpty()


def test_summary_preserves_precision_for_large_ids(spark, either_plan):
    offsets = np.random.default_rng(1).integers(0, 400, 1_001)
    [row] = describe_numeric(
        make_single_column_df(spark, *(offsets + 1e15), None), ["x"]
    ).collect()
    assert (row.n, row.null_pct) == (1_001, pytest.approx(100 / 1_002))
    assert row.std_value == pytest.approx(offsets.std(ddof=1), rel=1e-12)
    assert [row.q1, row.q2, row.q3] == list(
        np.quantile(offsets, [0.25, 0.5, 0.75]) + 1e15
    )


def test_stddev_is_null_for_single_value(spark):
    [row] = describe_numeric(make_single_column_df(spark, 4, None), ["x"]).collect()
    assert (row.mean_value, row.std_value, row.q1, row.q3) == (4, None, 4, 4)


def test_constant_column_has_histogram_but_no_density(spark):
    df = make_single_column_df(spark, 4, 4, None)
    assert collect_sorted_rows(compute_histogram(df, ["x"], bins=2)) == [
        ("x", 0, 3.5, 4.0, 0),
        ("x", 1, 4.0, 4.5, 2),
    ]
    assert estimate_density(df, ["x"]).isEmpty()


def test_non_numeric_columns(spark, small_dir):
    assert non_numeric_columns(read_sales(spark, small_dir)) == [
        "sale_date",
        "loaded_at",
    ]


@pytest.mark.parametrize("width", [5, 8])
def test_correlations_use_pairwise_complete_rows(spark, configure, width):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "50")
    rng = np.random.default_rng(2)
    base = rng.integers(0, 100, 900).astype(float)
    values = pd.DataFrame(
        {
            "base": base,
            "huge": rng.integers(0, 30, 900) - base,
            "constant": 0.1,
            "low_only": np.where(base < 50, rng.normal(size=900), np.nan),
            "flat_where_low": np.where(base < 50, 0.3, base),
            "high_only": np.where(base >= 50, rng.normal(size=900), np.nan),
            "absent": np.nan,
            "noise": rng.normal(size=900),
        }
    ).iloc[:, :width]
    values = values.mask(rng.random(values.shape) < 0.1)
    df = spark.createDataFrame(values.assign(huge=values.huge + 1e14)).replace(
        float("nan"), None
    )

    matrix = correlation_matrix(df.repartition(5), df.columns).collect()
    assert len(matrix) == width * width
    for col_a, col_b, n, r in matrix:
        complete = values[values[col_a].notna() & values[col_b].notna()]
        has_variance = complete[col_a].nunique() > 1 and complete[col_b].nunique() > 1
        assert n == len(complete)
        assert r == (
            pytest.approx(complete[col_a].corr(complete[col_b]), abs=1e-9)
            if has_variance
            else None
        )


def test_negative_correlations_are_included_only_in_absolute_mode(spark):
    rows = [
        ("a", "b", 9, -0.95),
        ("b", "a", 9, -0.95),
        ("a", "c", 9, 0.9),
        ("b", "c", 9, 0.9),
    ]
    matrix = create_local_df(
        spark, rows, "col_a string, col_b string, n bigint, r double"
    )
    assert collect_sorted_rows(find_correlated_pairs(matrix)) == [
        ("a", "c", 9, 0.9, 1),
        ("b", "c", 9, 0.9, 2),
    ]
    assert find_correlated_pairs(matrix, absolute=True).count() == 3


def test_estimated_fences_are_applied_exactly(spark, any_dir):
    prices = table(any_dir).set_index("row_id").item_price.dropna()
    filtered = approx_outlier_filter(spark, any_dir).toPandas()
    assert len(filtered[["q1", "q3"]].drop_duplicates()) == min(len(prices), 1)
    for (q1, q3), rows in filtered.groupby(["q1", "q3"]):
        assert_within_rank_error(q1, prices, 0.25)
        assert_within_rank_error(q3, prices, 0.75)
        inliers = prices[prices.between(q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1))]
        assert sorted(zip(rows.row_id, rows.item_price, strict=True)) == sorted(
            inliers.items()
        )


def test_monthly_quartiles_are_within_rank_error(spark, any_dir):
    melted = table(any_dir).melt("date_block_num", list(MEASURES)).dropna()
    groups = dict(list(melted.groupby(["date_block_num", "variable"]).value))
    rows = approx_monthly_quartiles(spark, any_dir).collect()
    assert len(rows) == len(groups)
    for period, measure, n, min_value, q1, q2, q3, max_value in rows:
        values = groups[period, measure]
        assert (n, min_value, max_value) == (len(values), values.min(), values.max())
        assert min_value <= q1 <= q2 <= q3 <= max_value
        for estimate, quantile in [(q1, 0.25), (q2, 0.5), (q3, 0.75)]:
            assert_within_rank_error(estimate, values, quantile)


def test_assortment_estimates_are_within_tolerance(spark, any_dir):
    sales = table(any_dir)
    groups = {
        (kind, group_id): items
        for kind in ("shop", "brand")
        for group_id, items in sales.groupby(f"{kind}_id").item_id
    }
    rows = approx_assortment_sizes(spark, any_dir).collect()
    assert len(rows) == len(groups)
    for kind, group_id, n_rows, estimate in rows:
        assert n_rows == len(groups[kind, group_id])
        assert estimate == pytest.approx(
            groups[kind, group_id].nunique(), rel=0.05, abs=2
        )


def test_join_key_overlap_estimates_are_within_tolerance(spark, any_dir):
    sales = table(any_dir)[["shop_id", "item_id", "sale_month", "sale_year"]].dropna()
    stock = table(any_dir, "stock_gaps").iloc[:, :4].dropna()
    sales_keys, stock_keys = (
        set(keys.itertuples(index=False, name=None)) for keys in (sales, stock)
    )
    [row] = approx_join_key_overlap(spark, any_dir).collect()
    assert (row.sales_rows, row.stock_rows) == (len(sales), len(stock))
    assert row.sales_keys == pytest.approx(len(sales_keys), rel=0.03, abs=2)
    assert row.stock_keys == pytest.approx(len(stock_keys), rel=0.03, abs=2)
    assert abs(row.common_keys - len(sales_keys & stock_keys)) <= max(
        0.05 * len(sales_keys | stock_keys), 4
    )


def test_sketches_are_within_tolerance_at_high_cardinality(spark):
    left = spark.range(900_000)
    right = spark.range(600_000, 1_000_000)
    [overlap] = approximate_overlap(left, right, ["id"]).collect()
    assert overlap[2:] == pytest.approx((900_000, 400_000, 300_000), rel=0.03)

    with_shop_id = left.withColumn("shop_id", F.col("id") % 3)
    rows = approximate_distinct(
        with_shop_id, "id", {"shop": "shop_id"}, "estimate"
    ).collect()
    assert [row.estimate for row in rows] == pytest.approx([300_000] * 3, rel=0.05)
