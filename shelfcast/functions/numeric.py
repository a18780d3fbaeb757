"""Numeric expressions and aggregates shared by features, reports and error metrics."""

from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F


def clip(
    value: Column,
    lower: Column | float | None = None,
    upper: Column | float | None = None,
) -> Column:
    """Clip a value to optional bounds. Unlike plain `greatest` and `least`, preserves nulls."""
    clipped = value
    if lower is not None:
        clipped = F.greatest(clipped, F.lit(lower))
    if upper is not None:
        clipped = F.least(clipped, F.lit(upper))
    return F.when(value.isNotNull(), clipped)


def log_feature(value: Column, floor: float = 1e-6) -> Column:
    """Return ln(1 + value) after clipping the value to a minimum of `floor`."""
    return F.log1p(clip(value, lower=floor))


def row_mean(values: Sequence[Column]) -> Column:
    """Return the row-wise mean of the columns, or null if any of them is null."""
    return reduce(add, values) / len(values)


def bin_index(
    value: Column, low: Column, high: Column, bins: int, epsilon: float = 0.0
) -> Column:
    """Return a value's equal-width bin index over [low, high]. The last bin includes `high`.

    `epsilon` is a floating-point tolerance: values just below a bin's lower edge go into that bin.
    A zero-width range maps all values to bin 0.
    """
    position = F.coalesce(F.try_divide((value - low) * bins, high - low), F.lit(0.0))
    index = F.least(F.floor(position + epsilon), F.lit(bins - 1)).cast("int")
    return F.when(value.isNotNull(), index)


def total(value: Column | str) -> Column:
    """Aggregate: the sum of the values, or 0 if there are no non-null values."""
    return F.coalesce(F.sum(value), F.lit(0))


def checksum(columns: Sequence[str]) -> Column:
    """Aggregate: an order-independent checksum of the columns. Assumes rows are distinct."""
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    return F.bit_xor(F.xxhash64(*columns, *map(F.isnull, columns)))


def rmse(error: Column) -> Column:
    """Aggregate: the root mean squared error."""
    return F.sqrt(F.avg(error * error))


def mae(error: Column) -> Column:
    """Aggregate: the mean absolute error."""
    return F.avg(F.abs(error))


def percent(numerator: Column, denominator: Column) -> Column:
    """Return 100 * numerator / denominator, or null if the denominator is zero or null."""
    return F.try_divide(numerator * 100.0, denominator)
