"""Sale-level features, with one job per feature group."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions.dates import date_parts, epoch_nanos, period_month, period_year
from shelfcast.operators.encoding import encode_labels
from shelfcast.operators.features import with_history, with_rolling_means
from shelfcast.operators.lookups import attach
from shelfcast.operators.ordered import OrderedRows
from shelfcast.operators.requests import with_default_features
from shelfcast.operators.splits import TEST_PERIOD
from shelfcast.operators.totals import STATISTICS, fit_statistics
from shelfcast.runtime import in_scratch
from shelfcast.schemas import PERIOD, TIME_ORDER, UNITS
from shelfcast.sources.tables import read_requests, read_sales


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive calendar features from each sale's date and booking period."""
    date, period = F.col("sale_date"), F.col(PERIOD)
    parts = date_parts(date)
    return read_sales(spark, data_dir).select(
        "row_id",
        *(parts[name].alias(f"date_{name}") for name in ("year", "month", "day")),
        *(parts[name].alias(name) for name in ("day_of_week", "week_of_year")),
        epoch_nanos(date).alias("epoch_ns"),
        period_year(period).alias("period_year"),
        period_month(period).alias("period_month"),
    )


def item_lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute two lags and a three-sale rolling mean of units, partitioned by item."""
    by_item = OrderedRows.of(read_sales(spark, data_dir), TIME_ORDER, keys=["item_id"])
    history = with_history(by_item, UNITS, lags=[1, 2], means=[3]).rows
    return history.select(
        "row_id", "item_id", UNITS, "lag_1", "lag_2", "rolling_mean_3"
    )


def table_rolling_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the first lag per item and its three-sale rolling mean across the whole table.

    This is the feature table's rolling mean before imputation, so it shows how often nulls occur.
    """
    sales = read_sales(spark, data_dir)
    n_rows = sales.count()
    by_item = OrderedRows.of(sales, TIME_ORDER, keys=["item_id"], n_rows=n_rows)
    lagged = by_item.with_lags(UNITS, {"lag_1": 1}).rows.select(*TIME_ORDER, "lag_1")
    ordered = OrderedRows.of(in_scratch(lagged), TIME_ORDER, n_rows=n_rows)
    return with_rolling_means(ordered, "lag_1", [3]).rows.drop("sale_date")


def forward_fill_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill missing prices, both across the whole table and per item."""
    sales = read_sales(spark, data_dir)
    n_rows = sales.count()
    for output_col, partition_keys in {
        "filled_table": [],
        "filled_item": ["item_id"],
    }.items():
        ordered = OrderedRows.of(sales, TIME_ORDER, partition_keys, n_rows=n_rows)
        sales = ordered.with_filled("item_price", output_col).rows
    return sales.select("row_id", "item_price", "filled_table", "filled_item")


def label_encode_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label-encode each sale's shop, item and brand ids as consecutive integers from 0."""
    code_cols = {
        "shop_id": "shop_code",
        "item_id": "item_code",
        "brand_id": "brand_code",
    }
    return encode_labels(read_sales(spark, data_dir), code_cols).select(
        "row_id", *code_cols.values()
    )


def add_shop_brand_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join full-history shop and brand statistics to each sale, filling nulls with 0."""
    sales = read_sales(spark, data_dir)
    return attach(sales, *fit_statistics(sales)).select("row_id", *STATISTICS).fillna(0)


def apply_train_statistics(
    spark: SparkSession, data_dir: str, test_period: int = TEST_PERIOD
) -> DataFrame:
    """Join shop and brand statistics fitted only on earlier months to the test month's sales."""
    test_df = read_sales(spark, data_dir)
    held_out = test_df.filter(F.col(PERIOD) == test_period).select(
        "row_id", "shop_id", "brand_id"
    )
    return attach(
        held_out, *fit_statistics(test_df.filter(F.col(PERIOD) < test_period))
    )


def request_default_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add constant defaults for the daily model features that requests do not provide."""
    return with_default_features(read_requests(spark, data_dir))
