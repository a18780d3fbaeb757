"""Exact quartiles and box plot statistics for columns of any cardinality."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.numeric import total
from shelfcast.operators.lookups import Lookup, attach
from shelfcast.operators.ordered import OrderedRows
from shelfcast.operators.reshape import count_values
from shelfcast.runtime import PERCENTILE_VALUES, checkpoint_df

QUARTILES = {"q1": 0.25, "q2": 0.5, "q3": 0.75}
# Tukey's fences lie this many interquartile ranges outside the quartiles.
IQR_MULTIPLIER = 1.5


@dataclass(frozen=True)
class ValueCounts:
    """The frequency `n` of each `value` per group, materialised in at most `size` rows.

    Pre-aggregating reduces a frequent value to a single row before the shuffle.
    """

    rows: DataFrame
    by: tuple[str, ...]
    size: int

    @classmethod
    def of(
        cls,
        df: DataFrame,
        columns: Sequence[str],
        by: Sequence[str] = (),
        weight: str | None = None,
    ) -> "ValueCounts":
        """Checkpoint the output of `count_values`, adding `column_name` to the grouping key."""
        counts_df = checkpoint_df(count_values(df, columns, by, weight))
        return cls(counts_df, (*by, "column_name"), counts_df.count())

    @property
    def is_small(self) -> bool:
        """Whether all the values fit in a single task."""
        return self.size <= PERCENTILE_VALUES.of(self.rows.sparkSession)

    def quartiles(self) -> DataFrame:
        """Return linearly interpolated `q1`, `q2` and `q3` for each group with a non-null value.

        Spark's `percentile` holds all distinct values of a group in one task, so it is used only
        for small tables. Larger tables are ranked in slices.
        """
        non_null_df = self.rows.filter(F.col("value").isNotNull())
        if self.is_small:
            percentiles = F.percentile("value", list(QUARTILES.values()), F.col("n"))
            columns = [
                percentiles[index].alias(name) for index, name in enumerate(QUARTILES)
            ]
            return non_null_df.groupBy(*self.by).agg(*columns)

        columns = [
            _quantile_expr(probability).alias(name)
            for name, probability in QUARTILES.items()
        ]
        return self.ranked().groupBy(*self.by).agg(*columns)

    def ranked(self) -> DataFrame:
        """Return non-null values with their group's count of smaller values `n_below` and total `n_all`."""
        non_null_df = self.rows.filter(F.col("value").isNotNull())
        ordered = OrderedRows.of(non_null_df, ["value"], self.by, n_rows=self.size)
        group_sizes = Lookup.computed(
            non_null_df.groupBy(*self.by).agg(F.sum("n").alias("n_all")), self.by
        )
        return attach(
            ordered.with_total_before("n", "n_below").rows,
            group_sizes,
            spread_by=["value"],
        )

    def with_quartiles(self) -> DataFrame:
        """Join each group's quartiles onto its value counts."""
        return attach(
            self.rows, Lookup.computed(self.quartiles(), self.by), spread_by=["value"]
        )


def compute_box_stats(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute the count, quartiles, whiskers and outlier count for each group and column.

    Null values and null groups are ignored.
    """
    counts = ValueCounts.of(df, columns, by)
    value = F.col("value")
    q1 = F.col("q1")
    q3 = F.col("q3")
    is_inlier = value.between(
        q1 - IQR_MULTIPLIER * (q3 - q1), q3 + IQR_MULTIPLIER * (q3 - q1)
    )
    return (
        counts.with_quartiles()
        .dropna(subset=[*by, "value"])
        .groupBy(*counts.by, *QUARTILES)
        .agg(
            F.sum("n").alias("n"),
            F.min(F.when(is_inlier, value)).alias("whisker_low"),
            F.max(F.when(is_inlier, value)).alias("whisker_high"),
            total(F.when(~is_inlier, F.col("n"))).alias("n_outliers"),
        )
        .select(
            *counts.by, "n", *QUARTILES, "whisker_low", "whisker_high", "n_outliers"
        )
    )


def _quantile_expr(probability: float) -> Column:
    """Aggregate ranked counts to the value at zero-based position probability * (n_all - 1)."""

    def value_at_rank(rank: Column) -> Column:
        return F.max(F.when(F.col("n_below") <= rank, F.col("value")))

    position = (F.col("n_all") - 1) * probability
    lower = value_at_rank(F.floor(position))
    upper = value_at_rank(F.ceil(position))
    fraction = F.max(position - F.floor(position))
    return F.when(lower == upper, lower).otherwise(
        (1 - fraction) * lower + fraction * upper
    )
