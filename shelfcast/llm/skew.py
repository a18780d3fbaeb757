"""Joins, grouping and running totals that balance load across tasks despite key skew."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from shelfcast.runtime import ConfigLimit, parallelism

# A join key with more rows than this may be split across tasks.
ROWS_PER_SALT = ConfigLimit("spark.shelfcast.llm.pieceRows", 128)

_SALTS_PER_TASK = 4
_MAX_WAVES = 16
_PIECES = "_pieces"
_SALT = "_salt"
_RANGE = "_range"
_BEFORE = "_before"


def group_round_robin(df: DataFrame, group_col: str, n_groups: int) -> GroupedData:
    """Group rows by the zero-based id in `group_col`, assigning groups to partitions round-robin.

    Hash-partitioning a few large groups would give some tasks several and others none.
    """
    n_partitions = min(n_groups, _MAX_WAVES * parallelism(df.sparkSession))
    with_group = df.withColumn(
        "group", F.coalesce(F.col(group_col).cast("int"), F.lit(0))
    )
    return with_group.repartitionById(n_partitions, "group").groupBy("group")


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    key: str,
    salt_cols: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Inner- or left-join `df` to `lookup`, salting hot keys with a hash of `salt_cols`.

    The keys of `df` are counted first, so it should be cheap to read twice. Only the hottest keys
    are broadcast, a few per task; any other key has less than one task's share of the rows.
    """
    spark = df.sparkSession
    n_tasks = parallelism(spark)
    rows_per_salt = ROWS_PER_SALT.of(spark)
    hot_keys = (
        df.groupBy(key)
        .count()
        .filter(F.col("count") > rows_per_salt)
        .orderBy(F.desc("count"), key)
        .limit(_SALTS_PER_TASK * n_tasks)
        .select(
            key,
            F.least(F.ceil(F.col("count") / rows_per_salt), F.lit(n_tasks)).alias(
                _PIECES
            ),
        )
    )
    n_salts = F.coalesce(_PIECES, F.lit(1))

    def add_salt(side: DataFrame, salt: Column) -> DataFrame:
        return (
            side.join(F.broadcast(hot_keys), key, "left")
            .withColumn(_SALT, salt)
            .drop(_PIECES)
        )

    left = add_salt(df, F.pmod(F.xxhash64(*salt_cols), n_salts))
    right = add_salt(lookup, F.explode(F.sequence(F.lit(0), n_salts - 1)))
    return left.join(right, [key, _SALT], how).drop(_SALT)


def with_total_before(
    df: DataFrame,
    output_col: str,
    value: Column,
    group_cols: Sequence[str],
    order_hash: Column,
    tiebreakers: Sequence[str],
) -> DataFrame:
    """Add the exclusive running total of `value` within each group, ordered by a 64-bit hash.

    Each group is split into ranges by the hash's leading bits. Running totals are computed per
    range, so only the range totals are shuffled to a single task.
    """
    range_bits = (_SALTS_PER_TASK * parallelism(df.sparkSession)).bit_length()
    bucketed = df.withColumn(_RANGE, F.shiftright(order_hash, 64 - range_bits))

    def sum_preceding(
        column: Column, keys: Sequence[str], *order_by: Column | str
    ) -> Column:
        window = Window.partitionBy(*keys).orderBy(*order_by)
        return (
            F.sum(column).over(window.rowsBetween(Window.unboundedPreceding, 0))
            - column
        )

    ranges = bucketed.groupBy(*group_cols, _RANGE).agg(F.sum(value).alias(_BEFORE))
    ranges = ranges.withColumn(
        _BEFORE, sum_preceding(F.col(_BEFORE), group_cols, _RANGE)
    )
    total = F.col(_BEFORE) + sum_preceding(
        value, [*group_cols, _RANGE], order_hash, *tiebreakers
    )
    return (
        bucketed.join(ranges, [*group_cols, _RANGE])
        .withColumn(output_col, total)
        .drop(_RANGE, _BEFORE)
    )
