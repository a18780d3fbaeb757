"""Single-pass approximate aggregations that shuffle fixed-size sketches instead of raw values."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.operators.quantiles import QUARTILES
from shelfcast.operators.reshape import explode_records

# Rank error of at most 0.02%.
QUANTILE_ACCURACY = 5_000
# Base-2 logarithms of the sketch sizes, for standard errors of about 0.8% and 0.4%.
_HLL_SIZE, _THETA_SIZE = 14, 16


def approximate_quartiles(
    df: DataFrame,
    columns: Sequence[str],
    by: Sequence[str],
    accuracy: int = QUANTILE_ACCURACY,
) -> DataFrame:
    """Compute approximate quartiles and the exact count, min and max per group and column."""

    def summary_exprs(name: str) -> dict[str, Column | str]:
        value = F.col(name).cast("double")
        estimate = F.percentile_approx(value, list(QUARTILES.values()), accuracy)
        return {
            "column_name": name,
            "n": F.count(value),
            "min_value": F.min(value),
            **{quartile: estimate[index] for index, quartile in enumerate(QUARTILES)},
            "max_value": F.max(value),
        }

    summaries = (
        df.dropna(subset=by)
        .groupBy(*by)
        .agg(explode_records(map(summary_exprs, columns)))
    )
    return summaries.filter(F.col("n") > 0)


def approximate_distinct(
    df: DataFrame, column: str, group_columns: Mapping[str, str], output_col: str
) -> DataFrame:
    """Compute each group's exact row count and, as `output_col`, its approximate distinct count.

    Spark sorts a task's rows when aggregating many sketches, which is fast only for a single
    numeric key, so each grouping scans its own two columns separately.
    """
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg(column, _HLL_SIZE))
    per_grouping = [
        df.filter(F.isnotnull(key))
        .groupBy(F.col(key).alias("group_id"))
        .agg(F.count("*").alias("n_rows"), estimate.alias(output_col))
        .select(F.lit(kind).alias("group_kind"), "*")
        for kind, key in group_columns.items()
    ]
    return reduce(DataFrame.unionByName, per_grouping)


def approximate_overlap(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return one row with exact row counts and estimated distinct keys per side and in common.

    Rows with a null in the key are ignored. The key columns must have the same types on each side.
    """

    def hash_keys(df: DataFrame, output_col: str) -> DataFrame:
        return df.dropna(subset=keys).select(F.xxhash64(*keys).alias(output_col))

    def estimate(sketch: Column | str) -> Column:
        return F.theta_sketch_estimate(sketch)

    hashes = hash_keys(left, "left").unionByName(
        hash_keys(right, "right"), allowMissingColumns=True
    )
    sketches = hashes.agg(
        F.count("left").alias("left_rows"),
        F.count("right").alias("right_rows"),
        F.theta_sketch_agg("left", _THETA_SIZE).alias("left"),
        F.theta_sketch_agg("right", _THETA_SIZE).alias("right"),
    )
    n_common = F.least(
        estimate(F.theta_intersection("left", "right")),
        estimate("left"),
        estimate("right"),
    )
    return sketches.select(
        "left_rows",
        "right_rows",
        estimate("left").alias("left_keys"),
        estimate("right").alias("right_keys"),
        n_common.alias("common_keys"),
    )
