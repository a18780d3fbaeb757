"""Distribution drift between earlier and recent values."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.numeric import total
from shelfcast.operators.lookups import Lookup, attach
from shelfcast.operators.ordered import OrderedRows
from shelfcast.runtime import checkpoint_df

_SIDES = ("earlier", "recent")


def compute_distribution_drift(
    df: DataFrame, columns: Sequence[str], is_recent: Column
) -> DataFrame:
    """Return earlier and recent counts and means, and `distance`, for each non-empty column.

    `distance` is the exact Kolmogorov-Smirnov statistic, the maximum difference between the two
    empirical CDFs: 0 for identical distributions, 1 for disjoint ranges, null if either is empty.
    Values are counted first and cumulative sums are computed in slices, so no binning is needed.
    """
    values = [F.col(name).cast("double").alias(name) for name in columns]
    recent = F.col("is_recent")
    counts_df = checkpoint_df(
        df.unpivot(is_recent.alias("is_recent"), values, "column_name", "value")
        .dropna()
        .groupBy("column_name", "value")
        .agg(F.count_if(~recent).alias("earlier"), F.count_if(recent).alias("recent"))
    )
    totals_df = counts_df.groupBy("column_name").agg(
        *(F.sum(period).alias(f"n_{period}") for period in _SIDES)
    )
    ordered = OrderedRows.of(counts_df, ["value"], keys=["column_name"])
    for period in _SIDES:
        ordered = ordered.with_total_before(period, f"{period}_below")

    def empirical_cdf(period: str) -> Column:
        return F.try_divide(f"{period}_below", f"n_{period}")

    def weighted_mean(period: str) -> Column:
        return F.try_divide(F.sum(F.col("value") * F.col(period)), F.sum(period))

    return (
        attach(
            ordered.rows,
            Lookup.computed(totals_df, ["column_name"]),
            spread_by=["value"],
        )
        .groupBy("column_name")
        .agg(
            *(total(period).alias(f"n_{period}") for period in _SIDES),
            *(weighted_mean(period).alias(f"mean_{period}") for period in _SIDES),
            F.max(F.abs(empirical_cdf("earlier") - empirical_cdf("recent"))).alias(
                "distance"
            ),
        )
    )
