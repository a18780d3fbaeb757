"""Holdout splits and cross-validation folds, assigned as a column without shuffling the table."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.numeric import total
from shelfcast.operators.ordered import slice_at_positions
from shelfcast.schemas import PERIOD

SPLITS = ("train", "val", "test")
# January and February 2020.
VAL_PERIOD, TEST_PERIOD = 24, 25
TEST_FRACTION = 0.2
SEED = 42


def last_period(df: DataFrame) -> int | None:
    """Return the latest period in `df`."""
    [(period,)] = df.agg(F.max(PERIOD)).collect()
    return period


def period_split(
    test_period: Column | int, val_period: Column | int | None = None
) -> Column:
    """Assign 'test' and 'val' to their periods, 'train' to earlier ones, and null otherwise."""
    period = F.col(PERIOD)
    split = F.when(period == test_period, "test")
    if val_period is None:
        return split.when(period < test_period, "train")
    return split.when(period == val_period, "val").when(period < val_period, "train")


def filter_split(df: DataFrame, name: str) -> DataFrame:
    return df.filter(F.col("split") == name)


def training_size(n_rows: int, test_fraction: float = TEST_FRACTION) -> int:
    """Return the training row count after holding out `test_fraction`, rounding the holdout up."""
    if not 0 <= test_fraction <= 1:
        raise ValueError(f"A share must lie between 0 and 1, not {test_fraction}")
    return n_rows - math.ceil(n_rows * Fraction(str(test_fraction)))


def with_tail_split(
    df: DataFrame, order_by: Sequence[str], test_fraction: float = TEST_FRACTION
) -> DataFrame:
    """Mark the last `test_fraction` of rows 'test', the rest 'train'. `order_by` must be unique."""
    n_rows = df.count()
    slices = slice_at_positions(
        df, order_by, [training_size(n_rows, test_fraction)], n_rows
    )
    return df.withColumn("split", F.when(slices.begun(1), "test").otherwise("train"))


def with_random_split(
    df: DataFrame,
    id_cols: Sequence[str],
    test_fraction: float = TEST_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Add an exact-size pseudo-random split determined only by the unique `id_cols` and `seed`."""
    hashed_df = df.withColumn("_draw", F.xxhash64(F.lit(seed), *id_cols))
    return with_tail_split(hashed_df, ["_draw", *id_cols], test_fraction).drop("_draw")


@dataclass(frozen=True)
class Fold:
    """A training set and the validation set that follows it."""

    number: int
    train: DataFrame
    val: DataFrame
    n_train: int
    n_val: int


@dataclass(frozen=True)
class ExpandingFolds:
    """Expanding-window folds: fold i trains on `block` 0 through i and validates on block i + 1.

    All validation blocks have the same size, and block 0 takes the remainder. If there are fewer
    rows than blocks, both `folds` and `rows` are empty.
    """

    rows: DataFrame
    folds: tuple[Fold, ...]

    @classmethod
    def of(
        cls, df: DataFrame, order_by: Sequence[str], n_folds: int
    ) -> "ExpandingFolds":
        """Build folds by row position in a unique ordering, so a boundary may fall within a day."""
        n_rows = df.count()
        n_val = n_rows // (n_folds + 1)
        if n_val == 0:
            return cls(df.withColumn("block", F.lit(0)).filter(F.lit(False)), ())
        starts = range(n_rows - n_folds * n_val, n_rows, n_val)
        blocks = slice_at_positions(df, order_by, starts, n_rows)
        at_or_after = [blocks.begun(block) for block in range(n_folds + 2)]
        folds = [
            Fold(
                i,
                df.filter(~at_or_after[i + 1]),
                df.filter(at_or_after[i + 1] & ~at_or_after[i + 2]),
                start,
                n_val,
            )
            for i, start in enumerate(starts)
        ]
        return cls(blocks.tag(df, "block"), tuple(folds))


def split_ranges(df: DataFrame) -> DataFrame:
    """Report each split's size, period and date range, and rows overlapping earlier splits."""
    date, split = F.col("sale_date"), F.col("split")
    daily_df = (
        df.filter(split.isNotNull())
        .groupBy("split", "sale_date")
        .agg(
            F.count("*").alias("n"),
            F.min(PERIOD).alias("first"),
            F.max(PERIOD).alias("last"),
        )
    )
    prior_end_exprs = [
        expr
        for index, name in enumerate(SPLITS[1:], start=1)
        for expr in (F.lit(name), F.max(F.when(split.isin(*SPLITS[:index]), date)))
    ]
    prior_end_date = F.try_element_at(
        df.agg(F.create_map(*prior_end_exprs)).scalar(), split
    )
    return (
        daily_df.withColumn("overlaps", date <= prior_end_date)
        .groupBy("split")
        .agg(
            F.sum("n").alias("n_rows"),
            F.min("first").alias("first_period"),
            F.max("last").alias("last_period"),
            F.min(date).alias("first_date"),
            F.max(date).alias("last_date"),
            total(F.when(F.col("overlaps"), F.col("n"))).alias("n_overlap"),
        )
    )
