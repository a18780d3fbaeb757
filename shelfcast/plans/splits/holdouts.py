"""Validation and test holdout strategies for sales, with a data leakage check."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions.numeric import total
from shelfcast.operators.ordered import OrderedRows
from shelfcast.operators.slices import sort_key
from shelfcast.operators.splits import (
    SEED,
    TEST_PERIOD,
    TEST_FRACTION,
    VAL_PERIOD,
    ExpandingFolds,
    last_period,
    period_split,
    split_ranges,
    training_size,
    with_random_split,
)
from shelfcast.schemas import PERIOD, TIME_ORDER, UNITS
from shelfcast.sources.tables import read_sales


def period_splits(
    spark: SparkSession,
    data_dir: str,
    val_period: int = VAL_PERIOD,
    test_period: int = TEST_PERIOD,
) -> DataFrame:
    """Assign sales to splits by holding out the last month, the last two, or two given months."""
    sales = read_sales(spark, data_dir)
    max_period = F.lit(last_period(sales)).cast("bigint")
    return sales.select(
        "row_id",
        PERIOD,
        period_split(max_period).alias("last_split"),
        period_split(max_period, max_period - 1).alias("relative_split"),
        period_split(test_period, val_period).alias("fixed_split"),
    )


def split_range_audit(
    spark: SparkSession,
    data_dir: str,
    val_period: int = VAL_PERIOD,
    test_period: int = TEST_PERIOD,
) -> DataFrame:
    """Report each split's range and how many of its sales overlap an earlier split's dates."""
    sales = read_sales(spark, data_dir)
    return split_ranges(
        sales.withColumn("split", period_split(test_period, val_period))
    )


def split_ordered_fraction(
    spark: SparkSession, data_dir: str, test_fraction: float = TEST_FRACTION
) -> DataFrame:
    """Number sales chronologically and hold out the last `test_fraction` as the test set."""
    sales = read_sales(spark, data_dir)
    n_rows = sales.count()
    numbered = (
        OrderedRows.of(sales, TIME_ORDER, n_rows=n_rows).with_position("row_pos").rows
    )
    split = F.when(
        F.col("row_pos") < training_size(n_rows, test_fraction), "train"
    ).otherwise("test")
    return numbered.select("row_id", "row_pos", split.alias("split"))


def split_random(
    spark: SparkSession,
    data_dir: str,
    test_fraction: float = TEST_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Return a reproducible random split of the sales with an exact number of test rows."""
    sales = read_sales(spark, data_dir).select("row_id", PERIOD)
    return with_random_split(sales, ["row_id"], test_fraction, seed)


def expanding_folds(spark: SparkSession, data_dir: str, n_folds: int = 5) -> DataFrame:
    """Report row count, bounds and units for each expanding fold's training and validation sets.

    Sales are pre-aggregated by block and day, so only the aggregates are replicated per fold.
    """
    blocks = ExpandingFolds.of(read_sales(spark, data_dir), TIME_ORDER, n_folds).rows
    block = F.col("block")
    fold = F.col("fold")
    order_key = sort_key(["block", "sale_date"])
    return (
        blocks.groupBy("block", "sale_date")
        .agg(
            F.count("*").alias("n_rows"),
            F.min("row_id").alias("first_row_id"),
            F.max("row_id").alias("last_row_id"),
            F.sum(UNITS).alias("units"),
        )
        .withColumn("fold", F.explode(F.sequence(F.lit(0), F.lit(n_folds - 1))))
        .filter(block <= fold + 1)
        .groupBy("fold", F.when(block <= fold, "train").otherwise("val").alias("split"))
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.min_by("first_row_id", order_key).alias("first_row_id"),
            F.max_by("last_row_id", order_key).alias("last_row_id"),
            F.min("sale_date").alias("first_date"),
            F.max("sale_date").alias("last_date"),
            total("units").alias("units"),
        )
    )
