"""Calendar features derived from dates and monthly period indices, independent of time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Monthly period 0 is January of this year.
FIRST_YEAR = 2018

_NANOS_PER_DAY = 86_400 * 10**9
# Serial number of the 1904 date system's epoch in the 1900 date system.
_EPOCH_1904_OFFSET_DAYS = 1_462
# Spreadsheet serial numbers for 1970-01-01, 0001-01-01 and 9999-12-31.
_UNIX_EPOCH_SERIAL = 25_569
_FIRST_SERIAL = -693_593
_LAST_SERIAL = 2_958_465


def date_parts(date: Column) -> dict[str, Column]:
    """Extract the calendar year, month, day, day of week (Monday = 0) and ISO week."""
    return {
        "year": F.year(date),
        "month": F.month(date),
        "day": F.dayofmonth(date),
        "day_of_week": F.weekday(date),
        "week_of_year": F.weekofyear(date),
    }


def epoch_nanos(date: Column) -> Column:
    """Convert a date to Unix epoch nanoseconds at midnight UTC, or null on 64-bit overflow."""
    return F.try_multiply(F.unix_date(date).cast("bigint"), F.lit(_NANOS_PER_DAY))


def period_of(date: Column, first_year: int = FIRST_YEAR) -> Column:
    """Return a date's period index: the number of months since January of `first_year`."""
    return (F.year(date) - first_year) * 12 + F.month(date) - 1


def period_month(period: Column) -> Column:
    """Return the calendar month (1-12) of a period."""
    return (F.pmod(period, F.lit(12)) + 1).cast("int")


def period_year(period: Column, first_year: int = FIRST_YEAR) -> Column:
    """Return the calendar year of a period."""
    return (F.floor(period / 12) + first_year).cast("int")


def first_of_month(year: Column, month: Column) -> Column:
    """Return the first day of the month, or null if the year or month is out of range."""
    return F.when(
        year.between(1, 9999) & month.between(1, 12), F.make_date(year, month, F.lit(1))
    )


def date_from_serial(serial: Column, from_1904: Column | bool = False) -> Column:
    """Convert a spreadsheet serial number to a date, discarding the time of day.

    2018-01-01 is 43101 in the default 1900 date system and 41639 in the 1904 system (`from_1904`).
    """
    serial = serial + F.when(F.lit(from_1904), _EPOCH_1904_OFFSET_DAYS).otherwise(0)
    in_range = (serial >= _FIRST_SERIAL) & (serial < _LAST_SERIAL + 1)
    epoch_days = F.when(in_range, (F.floor(serial) - _UNIX_EPOCH_SERIAL).cast("int"))
    return F.date_from_unix_date(epoch_days)
