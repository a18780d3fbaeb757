"""Pearson correlations over pairwise-complete rows."""

from collections.abc import Sequence
from functools import partial
from itertools import combinations_with_replacement

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.numeric import clip
from shelfcast.operators import pair_moments
from shelfcast.operators.reshape import explode_records
from shelfcast.runtime import create_local_df

cloudpickle.register_pickle_by_value(pair_moments)

STRONG_CORRELATION = 0.8

# Spark aggregates cost one update per pair per row. Above this limit, matrix products are faster.
_MAX_COLUMNS_FOR_AGGREGATES = 5


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return `n` and `r` for each ordered column pair. `r` is null if either column is constant."""
    numeric_df = df.select(*(F.col(name).cast("double") for name in columns))
    use_aggregates = len(columns) <= _MAX_COLUMNS_FOR_AGGREGATES
    moments_df = (
        _moments_from_aggregates(numeric_df)
        if use_aggregates
        else _moments_from_matrices(numeric_df)
    )
    pairs_df = create_local_df(
        df.sparkSession,
        [
            (name_a, name_b, min(a, b), max(a, b))
            for a, name_a in enumerate(columns)
            for b, name_b in enumerate(columns)
        ],
        "col_a string, col_b string, a int, b int",
    )
    r = F.when(F.col("a") == F.col("b"), 1.0).otherwise(
        clip(F.try_divide("sab", F.sqrt("saa") * F.sqrt("sbb")), -1.0, 1.0)
    )
    # Safe to broadcast: the moments have at most one row per column pair.
    return pairs_df.join(F.broadcast(moments_df), ["a", "b"], "left").select(
        "col_a",
        "col_b",
        F.coalesce(F.col("n").cast("bigint"), F.lit(0)).alias("n"),
        F.when((F.col("saa") > 0) & (F.col("sbb") > 0), r).alias("r"),
    )


def find_correlated_pairs(
    matrix_df: DataFrame, threshold: float = STRONG_CORRELATION, absolute: bool = False
) -> DataFrame:
    """Return unique off-diagonal pairs with `r` above `threshold`, ranked from 1 by ascending `r`.

    If `absolute` is set, strong negative correlations are included too.
    """
    strength = F.abs("r") if absolute else F.col("r")
    correlated_df = matrix_df.filter(
        (F.col("col_a") < F.col("col_b")) & (strength > threshold)
    )
    # Round to nine decimals so that summation order cannot break ties between equal correlations.
    entry = F.struct(F.round("r", 9).alias("order"), "col_a", "col_b", "n", "r")
    ranked_df = correlated_df.agg(F.sort_array(F.collect_list(entry)).alias("pairs"))
    return ranked_df.select(F.posexplode("pairs").alias("index", "pair")).select(
        "pair.col_a",
        "pair.col_b",
        "pair.n",
        "pair.r",
        (F.col("index") + 1).alias("pair_no"),
    )


def _moments_from_aggregates(df: DataFrame) -> DataFrame:
    def zero_if_constant(name: str, sum_squares: Column) -> Column:
        return F.when(F.max(name) > F.min(name), sum_squares).otherwise(0.0)

    # Subtract each column's minimum to avoid losing precision to a large common offset.
    [minimums] = df.agg(*map(F.min, df.columns)).fillna(0).collect()
    shifted = [
        F.col(name) - minimum
        for name, minimum in zip(df.columns, minimums, strict=True)
    ]
    pairs = combinations_with_replacement(enumerate(shifted), 2)
    records = [{"a": a, "b": b, "x": x, "y": y} for (a, x), (b, y) in pairs]
    return (
        df.select(explode_records(records))
        .dropna()
        .groupBy("a", "b")
        .agg(
            F.count("*").alias("n"),
            zero_if_constant("x", F.regr_sxx("y", "x")).alias("saa"),
            zero_if_constant("y", F.regr_syy("y", "x")).alias("sbb"),
            F.regr_sxy("y", "x").alias("sab"),
        )
    )


def _moments_from_matrices(df: DataFrame) -> DataFrame:
    """Compute one row of moments per column pair and partition, then merge across partitions."""
    partial_df = df.mapInArrow(
        partial(pair_moments.partition_moments, width=len(df.columns)),
        pair_moments.MOMENTS_SCHEMA,
    )

    def rebase_mean(side: str) -> Column:
        origin = F.col(f"origin_{side}")
        return (
            origin
            - F.min(origin).over(Window.partitionBy("a", "b"))
            + F.col(f"mean_{side}")
        )

    def merge_moment(x: str, y: str) -> Column:
        n = F.col("n")
        mean_x = F.col(f"gap_{x}")
        mean_y = F.col(f"gap_{y}")
        correction = F.sum(n * mean_x * mean_y) - F.sum(n * mean_x) * F.sum(
            n * mean_y
        ) / F.sum(n)
        return (F.sum(f"s{x}{y}") + correction).alias(f"s{x}{y}")

    return (
        partial_df.withColumns({"gap_a": rebase_mean("a"), "gap_b": rebase_mean("b")})
        .groupBy("a", "b")
        .agg(
            F.sum("n").alias("n"),
            merge_moment("a", "a"),
            merge_moment("b", "b"),
            merge_moment("a", "b"),
        )
    )
