"""Outlier removal with IQR fences. Bounds are literals, so filters push down to the Parquet scan."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.numeric import total
from shelfcast.operators.quantiles import IQR_MULTIPLIER, ValueCounts
from shelfcast.operators.reshape import explode_records
from shelfcast.operators.sketches import QUANTILE_ACCURACY
from shelfcast.runtime import checkpoint_df

# Columns filtered for outliers before modelling, in the order the filters are applied.
TRIMMED_COLUMNS = ("item_price", "discamount", "promo_time")


@dataclass(frozen=True)
class Fence:
    """The accepted range of a column. Its quartiles are None if the column had no values."""

    column: str
    q1: float | None
    q3: float | None
    reach: float = IQR_MULTIPLIER

    @property
    def low(self) -> float | None:
        return None if self.q1 is None else self.q1 - self.reach * (self.q3 - self.q1)

    @property
    def high(self) -> float | None:
        return None if self.q1 is None else self.q3 + self.reach * (self.q3 - self.q1)

    def admits(self) -> Column:
        """Return a predicate for values within the inclusive bounds. Nulls do not pass."""
        return (
            F.lit(False)
            if self.q1 is None
            else F.col(self.column).between(self.low, self.high)
        )


def within_fences(fences: Sequence[Fence]) -> Column:
    """Return a predicate for rows that are within every fence."""
    return reduce(and_, (fence.admits() for fence in fences), F.lit(True))


def fit_fences(
    df: DataFrame,
    columns: Sequence[str] = TRIMMED_COLUMNS,
    reach: float = IQR_MULTIPLIER,
) -> list[Fence]:
    """Fit an exact fence for each column in turn, on the rows that pass the previous fences.

    The table is scanned once to count each value combination; every step reuses those counts.
    """
    return fit_fences_from_counts(count_combinations(df, columns), columns, reach)


def count_combinations(
    df: DataFrame, columns: Sequence[str] = TRIMMED_COLUMNS
) -> DataFrame:
    """Return each distinct combination of the columns' values with its row count `n`."""
    return checkpoint_df(df.groupBy(*columns).agg(F.count("*").alias("n")))


def fit_fences_from_counts(
    combination_counts: DataFrame,
    columns: Sequence[str] = TRIMMED_COLUMNS,
    reach: float = IQR_MULTIPLIER,
    size: int | None = None,
) -> list[Fence]:
    """Fit the same fences as `fit_fences` from the output of `count_combinations`.

    Pass the number of combinations as `size` if it is already known.
    """
    size = combination_counts.count() if size is None else size
    fences: list[Fence] = []
    for column in columns:
        inliers_df = combination_counts.filter(within_fences(fences))
        values = inliers_df.select(F.col(column).cast("double").alias("value"), "n")
        counts = ValueCounts(values, (), size)
        if not counts.is_small:
            counts = ValueCounts.of(inliers_df, [column], weight="n")
        [(q1, q3)] = counts.quartiles().select("q1", "q3").collect() or [(None, None)]
        fences.append(Fence(column, q1, q3, reach))
    return fences


def fit_approximate_fence(
    df: DataFrame,
    column: str,
    reach: float = IQR_MULTIPLIER,
    accuracy: int = QUANTILE_ACCURACY,
) -> Fence:
    """Fit a fence from a one-pass quantile sketch with a rank error of at most 1 / accuracy."""
    approx_quartiles = F.percentile_approx(
        F.col(column).cast("double"), [0.25, 0.75], accuracy
    )
    [(q1, q3)] = df.agg(
        F.get(approx_quartiles, 0), F.get(approx_quartiles, 1)
    ).collect()
    return Fence(column, q1, q3, reach)


def remove_outliers(
    df: DataFrame,
    columns: Sequence[str] = TRIMMED_COLUMNS,
    reach: float = IQR_MULTIPLIER,
) -> DataFrame:
    """Remove outliers by applying each column's IQR fence in turn."""
    return df.filter(within_fences(fit_fences(df, columns, reach)))


def build_fence_report(
    df: DataFrame, fences: Sequence[Fence], weight_col: str | None = None
) -> DataFrame:
    """Return one row per fence with its bounds and the row counts before and after filtering.

    If `weight_col` is given, it is used as each row's frequency weight.
    """
    row_weight = F.lit(1) if weight_col is None else F.col(weight_col)
    pass_counts = [
        total(F.when(within_fences(fences[:n]), row_weight)).alias(f"passed_{n}")
        for n in range(len(fences) + 1)
    ]
    steps = [
        {
            "step_no": step_no,
            "column_name": fence.column,
            "n_in": F.col(f"passed_{step_no - 1}"),
            "q1": F.lit(fence.q1).cast("double"),
            "q3": F.lit(fence.q3).cast("double"),
            "fence_low": F.lit(fence.low).cast("double"),
            "fence_high": F.lit(fence.high).cast("double"),
            "n_kept": F.col(f"passed_{step_no}"),
        }
        for step_no, fence in enumerate(fences, start=1)
    ]
    return df.agg(*pass_counts).select(explode_records(steps))
