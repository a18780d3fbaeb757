"""Row positions, lags and forward fills over a whole table or within groups of any size.

A plain window sends an entire group, or the entire table, to one task. This module runs the window
within slices (ranges of the sort order) instead. The state a slice needs from preceding slices, a
count or a few values, is precomputed in a pass over few columns that returns a few rows per slice,
and is embedded in the query plan as a literal.
"""

import json
from bisect import bisect_right
from collections import defaultdict, deque
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from itertools import accumulate
from operator import and_, or_

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, DoubleType, LongType

from shelfcast.functions.numeric import row_mean
from shelfcast.operators.slices import (
    SamplePool,
    Slices,
    as_json,
    constant_array,
    group_hash,
    sort_key,
)
from shelfcast.schemas import build_schema

SLICE = "_slice"
RANK = "_rank_in_slice"
_CARRY = "_carry"


@dataclass(frozen=True)
class OrderedRows:
    """A DataFrame with a declared sort order. Chained steps share one shuffle and one sort.

    >>> OrderedRows.of(sales, ["sale_date", "row_id"], keys=["item_id"]).with_lags(
    ...     "item_cnt_day", {"lag_1": 1}
    ... ).with_filled("item_price").rows
    """

    _df: DataFrame
    _slices: Slices
    _keys: tuple[str, ...]
    _order: tuple[str, ...]

    @classmethod
    def of(
        cls,
        df: DataFrame,
        order_by: Sequence[str],
        keys: Sequence[str] = (),
        tie_breakers: Sequence[str] = (),
        n_rows: int | None = None,
        rows_per_slice: int | None = None,
        pool: SamplePool | None = None,
    ) -> "OrderedRows":
        """Order rows ascending with nulls last, within `keys` if given and otherwise globally.

        Only a few rows may tie on `order_by`; they are ordered by `tie_breakers`, and must be
        identical if they still tie. `df` is scanned several times, so it should be materialised or
        cheap to recompute. Pass `n_rows` if it is already known. `rows_per_slice` and `pool` are
        passed to `Slices.balanced`.
        """
        slices = Slices.balanced(df, order_by, keys, n_rows, rows_per_slice, pool)
        return cls(
            slices.tag(df, SLICE), slices, tuple(keys), (*order_by, *tie_breakers)
        )

    @property
    def rows(self) -> DataFrame:
        """The DataFrame with all columns added so far. Row order is not guaranteed."""
        return self._df.drop(SLICE)

    @property
    def slices(self) -> Slices:
        return self._slices

    def values_before_slices(self, value_col: str, lookback: int) -> DataFrame:
        """Return one row per slice, in order, with the preceding values and their groups.

        The `before` column holds the last `lookback` values that precede the slice.
        """
        slice_ids = self._df.sparkSession.range(0, len(self._slices), 1, 1)
        slice_ids = slice_ids.select(F.col("id").cast("int").alias(SLICE))
        return slice_ids.select(
            self._values_before(self._df, value_col, lookback).alias("before")
        )

    def with_columns(self, columns: Mapping[str, Column]) -> "OrderedRows":
        """Add regular columns between two ordered steps."""
        return replace(self, _df=self._df.withColumns(dict(columns)))

    def drop(self, *names: str) -> "OrderedRows":
        return replace(self, _df=self._df.drop(*names))

    def with_tie_break(self, output_col: str) -> "OrderedRows":
        """Add a tie-breaker column so that a later sort can order identical rows the same way."""
        return self.with_columns({output_col: F.row_number().over(self._window)})

    def holding(self, df: DataFrame) -> "OrderedRows":
        """Apply this ordering to another view of the same rows, such as one with more columns."""
        return replace(self, _df=self._slices.tag(df, SLICE))

    def position(self) -> Column:
        """Return an expression for each row's zero-based position, for use in `with_columns`."""
        local_position = F.row_number().over(self._window).cast("bigint") - 1
        return local_position + self._weight_of_earlier_slices(F.lit(1))

    def with_position(self, output_col: str) -> "OrderedRows":
        return self.with_columns({output_col: self.position()})

    def with_total_before(self, weight_col: str, output_col: str) -> "OrderedRows":
        """Add the cumulative sum of the integer column `weight_col`, excluding the current row."""
        preceding_window = self._window.rowsBetween(Window.unboundedPreceding, -1)
        local_sum = F.coalesce(F.sum(weight_col).over(preceding_window), F.lit(0))
        return self.with_columns(
            {output_col: local_sum + self._weight_of_earlier_slices(F.col(weight_col))}
        )

    def with_running_lows(
        self, value_col: str, total_col: str, prefix_min_col: str, suffix_min_col: str
    ) -> DataFrame:
        """Return the rows with the running total of `value_col` and its prefix and suffix minima.

        `prefix_min_col` is the minimum total over preceding rows, and `suffix_min_col` over the
        current and following rows. Nulls count as zero. Groups that span slice boundaries get their
        cross-slice state from a broadcast table of at most two rows per slice.
        """
        partition_cols = [*self._keys, SLICE]
        amount = F.coalesce(value_col, F.lit(0))
        frame = (Window.unboundedPreceding, Window.currentRow)
        reverse_window = Window.partitionBy(*partition_cols).orderBy(
            *map(F.desc_nulls_first, self._order)
        )
        running_window = self._window.rowsBetween(*frame)
        totals_df = self._df.withColumn(total_col, F.sum(amount).over(running_window))

        slice_window = Window.partitionBy(*self._keys).orderBy(SLICE)
        preceding = slice_window.rowsBetween(Window.unboundedPreceding, -1)
        following = preceding.orderBy(F.desc(SLICE))
        slice_min = F.col("_start") + F.col("_low")
        boundary_stats = (
            self._in_cut_groups(totals_df)
            .groupBy(*partition_cols)
            .agg(F.sum(amount).alias("_sum"), F.min(total_col).alias("_low"))
            .withColumn("_start", F.coalesce(F.sum("_sum").over(preceding), F.lit(0)))
            .withColumns(
                {
                    "_earlier": F.min(slice_min).over(preceding),
                    "_later": F.min(slice_min).over(following),
                }
            )
        )
        offset = F.coalesce("_start", F.lit(0))
        merged_cols = {
            total_col: offset + F.col(total_col),
            prefix_min_col: F.least(offset + F.col(prefix_min_col), "_earlier"),
            suffix_min_col: F.least(offset + F.col(suffix_min_col), "_later"),
        }
        return (
            totals_df.withColumn(
                prefix_min_col,
                F.min(total_col).over(self._window.rowsBetween(frame[0], -1)),
            )
            .withColumn(
                suffix_min_col,
                F.min(total_col).over(reverse_window.rowsBetween(*frame)),
            )
            .join(F.broadcast(boundary_stats), partition_cols, "left")
            .withColumns(merged_cols)
            .select(*self.rows.columns, *merged_cols)
        )

    def with_lags(self, value_col: str, lags: Mapping[str, int]) -> "OrderedRows":
        """Add a lag of `value_col` for each name and offset in `lags`. Null keys get null lags."""
        if not lags:
            return self
        if min(lags.values()) < 1:
            raise ValueError(f"A lag looks at least one row back: {dict(lags)}")
        window = self._window
        local_lags = {
            name: F.lag(value_col, lag).over(window) for name, lag in lags.items()
        }
        df = self._df.withColumns({**local_lags, RANK: F.row_number().over(window)})
        df = df.withColumn(
            _CARRY, self._values_before(self._df, value_col, max(lags.values()))
        )
        rank = F.col(RANK)
        merged_cols = {
            name: self._if_keyed(
                F.coalesce(name, self._if_own(F.get(_CARRY, lag - rank)))
            )
            for name, lag in lags.items()
        }
        return replace(self, _df=df.withColumns(merged_cols).drop(RANK, _CARRY))

    def with_filled(
        self, value_col: str, output_col: str | None = None
    ) -> "OrderedRows":
        """Forward-fill nulls with no lookback limit. Rows with a null key keep their own value."""
        running_window = self._window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        df = self._df.withColumn(
            "_filled", F.last(value_col, ignorenulls=True).over(running_window)
        )
        non_null_df = self._df.filter(F.col(value_col).isNotNull())
        df = df.withColumn(_CARRY, self._values_before(non_null_df, value_col, 1))
        last_non_null = F.coalesce("_filled", self._if_own(F.get(_CARRY, 0)))
        filled = F.coalesce(value_col, self._if_keyed(last_non_null))
        return replace(
            self,
            _df=df.withColumn(output_col or value_col, filled).drop("_filled", _CARRY),
        )

    def rows_with_filled_means(
        self,
        value_col: str,
        window_sizes: Mapping[str, int],
        materialize: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataFrame:
        """Return the rows with forward-filled rolling means, whose windows include the current row.

        A mean requires a full window of non-null values. This is the final step of a chain without
        keys, and is equivalent to averaging lags and then calling `with_filled`. However, all means
        share a single pass that collects the slice boundary rows, which are used to fill in the
        leading rows of each slice. With `materialize`, the rows are sorted only once: boundary rows
        come from the materialised result, and the missing means are filled in on read.
        """
        if self._keys:
            raise ValueError("Within keys, combine with_lags and with_filled")
        if not window_sizes:
            return materialize(self.rows)
        window = self._window
        lookback = max(*window_sizes.values(), 2) - 1
        rank = F.col(RANK)
        running_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        means = {
            name: row_mean([F.lag(value_col, lag).over(window) for lag in range(size)])
            for name, size in window_sizes.items()
        }
        is_near_end = F.lead(SLICE, lookback).over(window).isNull()
        df = self._df.withColumns(
            {RANK: F.row_number().over(window), "_near_end": is_near_end} | means
        )
        df = df.withColumns(
            {
                name: F.last(name, ignorenulls=True).over(running_window)
                for name in window_sizes
            }
        )
        df = materialize(
            df.withColumn(RANK, F.when((rank <= lookback) | F.col("_near_end"), rank))
        )
        return merge_slice_boundaries(
            df.drop("_near_end"), len(self._slices), value_col, window_sizes
        )

    @property
    def _window(self) -> WindowSpec:
        return Window.partitionBy(*self._keys, SLICE).orderBy(
            *map(F.asc_nulls_last, self._order)
        )

    @property
    def _group(self) -> Column:
        return F.struct(*self._keys or [F.lit(0).alias("table")]).alias("group")

    def _if_keyed(self, value: Column) -> Column:
        return (
            F.when(reduce(and_, map(F.isnotnull, self._keys)), value)
            if self._keys
            else value
        )

    def _if_own(self, carry_entry: Column) -> Column:
        """Return the value carried over from a preceding slice if its group matches, else null."""
        return F.when(carry_entry["group"] == self._group, carry_entry["value"])

    def _in_cut_groups(self, df: DataFrame) -> DataFrame:
        return df.filter(group_hash(self._keys).isin(*self._slices.cut_groups))

    def _per_slice(
        self, entries: Sequence[Sequence[str]], value_type: DataType
    ) -> Column:
        """Return the (group, value) JSON entries for the row's slice as an array column."""
        group_type = self._df.select(self._group).schema[0].dataType
        entry_type = build_schema(group=group_type, value=value_type)
        json_arrays = [f"[{','.join(slice_entries)}]" for slice_entries in entries]
        return F.get(constant_array(json_arrays, ArrayType(entry_type)), F.col(SLICE))

    def _values_before(self, df: DataFrame, value_col: str, lookback: int) -> Column:
        """Return the last `lookback` values of `df` preceding the row's slice, nearest first."""
        slice_tails = defaultdict(list)
        if self._slices.cuts:
            reverse_order = map(F.desc_nulls_first, (*self._keys, *self._order))
            reverse_rank = F.row_number().over(
                Window.partitionBy(SLICE).orderBy(*reverse_order)
            )
            last_rows = (
                self._in_cut_groups(df)
                .withColumn(RANK, reverse_rank)
                .filter(F.col(RANK) <= lookback)
                .select(
                    SLICE,
                    RANK,
                    as_json(F.struct(self._group, F.col(value_col).alias("value"))),
                )
            )
            for slice_id, _, entry in sorted(last_rows.collect()):
                slice_tails[slice_id].append(entry)
        carry_entries: list[list[str]] = [[]]
        for slice_id in range(len(self._slices) - 1):
            carry_entries.append((slice_tails[slice_id] + carry_entries[-1])[:lookback])
        return self._per_slice(carry_entries, df.schema[value_col].dataType)

    def _weight_of_earlier_slices(self, weight: Column) -> Column:
        """Return the total weight of the row's group in all preceding slices."""
        carry_entries: list[list[str]] = [[] for _ in range(len(self._slices))]
        if self._slices.cuts:
            grouped = self._in_cut_groups(self._df).groupBy(SLICE, *self._keys)
            weights = grouped.agg(F.sum(weight).alias("_weight"))
            running_totals: dict[str, int] = {}
            # Collects one row per slice, plus one for each multi-slice group that starts mid-slice.
            weight_rows = weights.select(
                SLICE, as_json(self._group), "_weight"
            ).collect()
            for slice_id, group, slice_weight in sorted(weight_rows):
                if group in running_totals:
                    carry_entries[slice_id] = [
                        f'{{"group":{group},"value":{running_totals[group]}}}'
                    ]
                running_totals[group] = running_totals.get(group, 0) + (
                    slice_weight or 0
                )
        carry_entry = F.get(self._per_slice(carry_entries, LongType()), 0)
        return F.coalesce(self._if_own(carry_entry), F.lit(0))


def merge_slice_boundaries(
    df: DataFrame,
    n_slices: int,
    value_col: str,
    window_sizes: Mapping[str, int],
    position_col: str | None = None,
    boundary_df: DataFrame | None = None,
) -> DataFrame:
    """Convert per-`SLICE` forward-filled rolling means and positions into global ones.

    Only boundary rows, which can fall in a window that spans slices, have a (one-based) `RANK`.
    They are collected eagerly, which suits a materialised `df`. If they are passed as `boundary_df`
    instead, evaluation is lazy, and the shuffles shared by `df` and `boundary_df` run only once.
    """
    lookback = max([*window_sizes.values(), 2]) - 1
    rank = F.col(RANK)
    if boundary_df is not None:
        merged_cols = {
            name: F.coalesce(name, f"_opening_{name}") for name in window_sizes
        }
        if position_col is not None:
            merged_cols[position_col] = F.col(position_col) + F.col("_start")
        return (
            df.withColumn(RANK, F.least(rank, F.lit(lookback)))
            .join(
                F.broadcast(
                    _compute_leading_rows(
                        boundary_df, lookback, value_col, window_sizes
                    )
                ),
                [SLICE, RANK],
                "left",
            )
            .withColumns(merged_cols)
            .select(*df.drop(SLICE, RANK).columns)
        )

    # Safe to collect: at most 2 * lookback rows per slice have a rank, regardless of slice size.
    boundary_rows = sorted(
        df.filter(rank.isNotNull())
        .select(SLICE, RANK, value_col, *window_sizes)
        .collect()
    )

    def fill_mean(name: str) -> Column:
        leading_means: list[list[float | None]] = [[] for _ in range(n_slices)]
        window_values = deque([None] * window_sizes[name], maxlen=window_sizes[name])
        last_mean = None
        for row in boundary_rows:
            window_values.appendleft(row[value_col])
            if row[RANK] <= lookback:
                last_mean = (
                    last_mean
                    if None in window_values
                    else sum(window_values) / len(window_values)
                )
                leading_means[row[SLICE]].append(last_mean)
            elif row[name] is not None:
                last_mean = row[name]
        # Later rows with no mean within their slice are forward-filled from the last leading row.
        means_array = constant_array(
            list(map(json.dumps, leading_means)), ArrayType(DoubleType())
        )
        leading_mean = F.get(
            F.get(means_array, F.col(SLICE)), F.least(rank, F.lit(lookback)) - 1
        )
        return F.coalesce(name, leading_mean)

    merged_cols = {name: fill_mean(name) for name in window_sizes}
    if position_col is not None:
        slice_sizes = {row[SLICE]: row[RANK] for row in boundary_rows}
        offsets = accumulate(
            (slice_sizes.get(slice_id, 0) for slice_id in range(n_slices - 1)),
            initial=0,
        )
        offset = F.get(
            constant_array(list(map(str, offsets)), LongType()), F.col(SLICE)
        )
        merged_cols[position_col] = F.col(position_col) + offset
    return df.withColumns(merged_cols).drop(SLICE, RANK)


def _compute_leading_rows(
    boundary_df: DataFrame,
    lookback: int,
    value_col: str,
    window_sizes: Mapping[str, int],
) -> DataFrame:
    """Return each slice's first `lookback` rows with their filled means and `_start` offset."""
    # The few boundary rows fit in one partition. A constant key avoids Spark's no-partition warning.
    window = Window.partitionBy(F.pmod(SLICE, F.lit(1))).orderBy(SLICE, RANK)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rank = F.col(RANK)

    def fill_mean(name: str) -> Column:
        mean = row_mean(
            [F.lag(value_col, lag).over(window) for lag in range(window_sizes[name])]
        )
        merged_mean = F.when(rank <= lookback, mean).otherwise(F.col(name))
        return (
            F.last(merged_mean, ignorenulls=True)
            .over(running_window)
            .alias(f"_opening_{name}")
        )

    previous_slice_size = F.when(rank == 1, F.lag(RANK, 1, 0).over(window))
    offset = F.sum(previous_slice_size).over(running_window).alias("_start")
    return boundary_df.select(
        SLICE, RANK, offset, *map(fill_mean, window_sizes)
    ).filter(rank <= lookback)


def slice_at_positions(
    df: DataFrame, order_by: Sequence[str], positions: Sequence[int], n_rows: int
) -> Slices:
    """Return slices that start exactly at the given zero-based positions of a unique sort order.

    Row counts locate each position, and only the slices that contain one are sorted. The full table
    is never shuffled, either here or when it is tagged with the resulting slices.
    """
    coarse_slices = Slices.balanced(df, order_by, n_rows=n_rows)
    slice_sizes = (
        dict(coarse_slices.tag(df, SLICE).groupBy(SLICE).count().collect())
        if coarse_slices.cuts
        else {}
    )
    offsets = [
        0,
        *accumulate(
            slice_sizes.get(slice_id, 0) for slice_id in range(len(coarse_slices) - 1)
        ),
    ]
    target_ids = {bisect_right(offsets, position) - 1 for position in positions}
    predicates = [
        coarse_slices.begun(slice_id) & ~coarse_slices.begun(slice_id + 1)
        for slice_id in target_ids
    ]
    candidates_df = coarse_slices.tag(
        df.filter(reduce(or_, predicates, F.lit(False))), SLICE
    )

    window = Window.partitionBy(SLICE).orderBy(*map(F.asc_nulls_last, order_by))
    offset = F.get(constant_array(list(map(str, offsets)), LongType()), F.col(SLICE))
    boundary_keys = (
        candidates_df.withColumn("_position", F.row_number().over(window) - 1 + offset)
        .filter(F.col("_position").isin(*positions))
        .select("_position", as_json(F.struct(*order_by)))
    )
    return replace(
        coarse_slices, cuts=tuple(key for _, key in sorted(boundary_keys.collect()))
    )


def take_first_rows(
    df: DataFrame, order_by: Sequence[str], n: int, position_col: str
) -> DataFrame:
    """Return the first `n` rows with their positions. Each task emits only its local top `n`."""
    top_df = df.orderBy(*map(F.asc_nulls_last, order_by)).limit(n)
    entry = F.struct(sort_key(order_by), F.struct("*").alias("row"))
    sorted_df = top_df.agg(F.sort_array(F.collect_list(entry)).alias("entries"))
    indexed_df = sorted_df.select(F.posexplode("entries").alias(position_col, "_entry"))
    return indexed_df.select(position_col, "_entry.row.*")
