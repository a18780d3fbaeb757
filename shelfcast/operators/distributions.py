"""Histograms and kernel density estimates, computed without sampling."""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions.numeric import bin_index
from shelfcast.operators.reshape import count_values
from shelfcast.runtime import create_local_df

HISTOGRAM_BINS = 30
DENSITY_POINTS = 200

_MIN_DENSITY = 1e-12
# Beyond this many bandwidths a Gaussian kernel underflows to 0 in double precision.
_KERNEL_CUTOFF = 39


class ColumnStats(NamedTuple):
    """A column's non-null count, minimum, maximum and sample standard deviation."""

    column_name: str
    n_values: int
    low: float
    high: float
    deviation: float | None


def compute_column_stats(df: DataFrame, columns: Sequence[str]) -> list[ColumnStats]:
    """Compute summary statistics in one pass, omitting columns with no non-null values."""
    values = [F.col(name).cast("double") for name in columns]
    [row] = df.agg(
        *(F.struct(F.count(v), F.min(v), F.max(v), F.stddev_samp(v)) for v in values)
    ).collect()
    column_stats = [
        ColumnStats(name, *aggs) for name, aggs in zip(columns, row, strict=True)
    ]
    return [stats for stats in column_stats if stats.n_values]


def column_stats_to_df(
    spark: SparkSession, column_stats: Sequence[ColumnStats]
) -> DataFrame:
    """Convert the statistics to a DataFrame. With one row per column, it is safe to broadcast."""
    schema = (
        "column_name string, n_values bigint, low double, high double, deviation double"
    )
    return create_local_df(spark, column_stats, schema)


def compute_histogram(
    df: DataFrame,
    columns: Sequence[str],
    bins: int = HISTOGRAM_BINS,
    tolerance: float = 0.0,
) -> DataFrame:
    """Count values in equal-width bins spanning each column's range, including empty bins.

    A constant column is given a range of width 1. `tolerance` is passed to `bin_index`.
    """
    column_stats = [
        (
            stats
            if stats.low < stats.high
            else stats._replace(low=stats.low - 0.5, high=stats.high + 0.5)
        )
        for stats in compute_column_stats(df, columns)
    ]
    binned_df = df.withColumns(
        {
            name: bin_index(F.col(name), F.lit(low), F.lit(high), bins, tolerance)
            for name, _, low, high, _ in column_stats
        }
    )
    counts_df = count_values(binned_df, columns).withColumn(
        "bin_no", F.col("value").cast("int")
    )
    stats_df = column_stats_to_df(df.sparkSession, column_stats)
    low = F.col("low")
    high = F.col("high")
    bin_no = F.col("bin_no")
    return _join_to_full_grid(stats_df, "bin_no", bins, counts_df).select(
        "column_name",
        "bin_no",
        (low + bin_no * (high - low) / bins).alias("bin_low"),
        (low + (bin_no + 1) * (high - low) / bins).alias("bin_high"),
        F.coalesce("n", F.lit(0)).alias("n"),
    )


def estimate_density(
    df: DataFrame,
    columns: Sequence[str],
    n_points: int = DENSITY_POINTS,
    centred: bool = False,
) -> DataFrame:
    """Compute a Gaussian KDE with Scott's bandwidth for columns with at least two distinct values.

    Grid points run from the minimum to the maximum or, if `centred`, are the midpoints of
    `n_points` bins. Each distinct value is evaluated once, only at points within the kernel cutoff.
    """
    low, high, value, bandwidth = map(F.col, ("low", "high", "value", "bandwidth"))
    offset, n_steps = (0.5, n_points) if centred else (0.0, n_points - 1)
    x = low + (F.col("point_no") + offset) * (high - low) / n_steps

    def to_grid_index(coordinate: Column) -> Column:
        index = (coordinate - low) / (high - low) * n_steps - offset
        return F.greatest(F.lit(0), F.least(index, F.lit(n_points - 1)))

    stats_df = (
        column_stats_to_df(df.sparkSession, compute_column_stats(df, columns))
        .filter(high > low)
        .withColumn("bandwidth", F.col("deviation") * F.pow("n_values", -1 / 5))
    )
    points_in_range = F.sequence(
        F.floor(to_grid_index(value - _KERNEL_CUTOFF * bandwidth)).cast("int"),
        F.ceil(to_grid_index(value + _KERNEL_CUTOFF * bandwidth)).cast("int"),
    )
    distance = (x - value) / bandwidth
    kernel_sums_df = (
        count_values(df, columns)
        .dropna()
        .join(F.broadcast(stats_df), "column_name")
        .withColumn("point_no", F.explode(points_in_range))
        .groupBy("column_name", "point_no")
        .agg(F.sum(F.col("n") * F.exp(distance * distance / -2)).alias("weight"))
    )
    density = F.col("weight") / (F.col("n_values") * bandwidth * math.sqrt(2 * math.pi))
    return _join_to_full_grid(stats_df, "point_no", n_points, kernel_sums_df).select(
        "column_name",
        "point_no",
        x.alias("x"),
        F.when(density >= _MIN_DENSITY, density).otherwise(0.0).alias("density"),
    )


def _join_to_full_grid(
    stats_df: DataFrame, index_col: str, size: int, cells_df: DataFrame
) -> DataFrame:
    """Build a grid of `size` rows per column and left join `cells_df` to it.

    `cells_df` is about as small as the grid, so it is broadcast.
    """
    grid_df = stats_df.withColumn(
        index_col, F.explode(F.sequence(F.lit(0), F.lit(size - 1)))
    )
    return grid_df.join(F.broadcast(cells_df), ["column_name", index_col], "left")
