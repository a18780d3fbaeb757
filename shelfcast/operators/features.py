"""Features for the daily model: calendar fields, lags and rolling means."""

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.dates import date_parts, period_month, period_year
from shelfcast.functions.numeric import log_feature, row_mean, total
from shelfcast.operators.block_history import add_history_in_blocks, should_use_blocks
from shelfcast.operators.ordered import OrderedRows
from shelfcast.operators.outliers import (
    Fence,
    count_combinations,
    fit_fences_from_counts,
    within_fences,
)
from shelfcast.operators.slices import SamplePool, has_skewed_key
from shelfcast.operators.splits import TEST_PERIOD, VAL_PERIOD, period_split
from shelfcast.runtime import (
    BLOCK_ROWS,
    in_scratch,
    run_concurrently,
    sized_for_sorting,
)
from shelfcast.schemas import PERIOD, STOCK_DAYS, TIME_ORDER, UNITS

MeanScope = Literal["table", "item"]

LAGS, MEAN_SIZE = (1, 2), 3
# Joins can duplicate a sale, so the joined columns break ties when sorting clean sales by time.
DUPLICATE_ORDER = (STOCK_DAYS, "item_category_id", "item_category")

_COPY_NO, _COPY_ID = "_copy_no", "_copy_id"


def lag_name(back: int) -> str:
    return f"lag_{back}"


def mean_name(size: int) -> str:
    return f"rolling_mean_{size}"


def history_columns(names: Sequence[str]) -> list[str]:
    """Filter column names to the row-based lag and rolling mean features."""
    return [name for name in names if re.fullmatch(r"(lag|rolling_mean)_\d+", name)]


@dataclass(frozen=True)
class HistorySpec:
    """Lag offsets and rolling mean window sizes, in rows."""

    lags: Sequence[int] = LAGS
    windows: Sequence[int] = (MEAN_SIZE,)

    def __post_init__(self) -> None:
        if min([*self.lags, *self.windows], default=1) < 1:
            raise ValueError(f"Lags and windows must be at least one row: {self}")

    @property
    def names(self) -> list[str]:
        return list(
            dict.fromkeys([*map(lag_name, self.lags), *map(mean_name, self.windows)])
        )


def with_calendar(df: DataFrame) -> DataFrame:
    """Set month, day, weekday and ISO week from `sale_date`."""
    parts = date_parts(F.col("sale_date"))
    return df.withColumns(
        {
            "sale_month": parts["month"],
            "sale_day": parts["day"],
            "day_of_week": parts["day_of_week"],
            "week_of_year": parts["week_of_year"],
        }
    )


def with_month_and_year(df: DataFrame) -> DataFrame:
    """Set `sale_month` and `sale_year` from `sale_date`, or the period if that column is absent."""
    if "sale_date" in df.columns:
        month = F.month("sale_date")
        year = F.year("sale_date")
    elif PERIOD in df.columns:
        month = period_month(F.col(PERIOD))
        year = period_year(F.col(PERIOD))
    else:
        return df
    return df.withColumns({"sale_month": month, "sale_year": year})


def with_history(
    ordered: OrderedRows,
    value_col: str = UNITS,
    lags: Sequence[int] = LAGS,
    means: Sequence[int] = (MEAN_SIZE,),
) -> OrderedRows:
    """Add lags and rolling means that exclude the current row. Means require a full window."""
    lag_offsets = {
        f"_back_{offset}": offset for offset in range(1, max([0, *lags, *means]) + 1)
    }
    lag_cols = [F.col(name) for name in lag_offsets]
    features = {lag_name(offset): lag_cols[offset - 1] for offset in lags}
    features |= {mean_name(size): row_mean(lag_cols[:size]) for size in means}
    return (
        ordered.with_lags(value_col, lag_offsets)
        .with_columns(features)
        .drop(*lag_offsets)
    )


def with_rolling_means(
    ordered: OrderedRows, value_col: str, means: Sequence[int] = (MEAN_SIZE,)
) -> OrderedRows:
    """Add rolling means that include the current row. Means require a full window."""
    lag_offsets = {f"_back_{offset}": offset for offset in range(1, max(means))}
    window_cols = [F.col(name) for name in (value_col, *lag_offsets)]
    features = {mean_name(size): row_mean(window_cols[:size]) for size in means}
    return (
        ordered.with_lags(value_col, lag_offsets)
        .with_columns(features)
        .drop(*lag_offsets)
    )


@dataclass(frozen=True)
class SalesInTime:
    """Time-ordered clean sales, range-partitioned on `order_by` with `then_by` as tie-breaker."""

    rows: DataFrame
    n_rows: int
    order_by: tuple[str, ...] = TIME_ORDER
    then_by: tuple[str, ...] = DUPLICATE_ORDER
    # Sample shared by the global and per-item orderings.
    pool: SamplePool | None = None

    @classmethod
    def of(
        cls,
        clean: DataFrame,
        ids: Sequence[str] = ("row_id",),
        n_rows: int | None = None,
    ) -> "SalesInTime":
        """Build the ordering, splitting a sale's duplicates across tasks only if they cause skew.

        `ids` identify a sale and order sales within a day. Duplicates may be identical, so on skew
        they get a surrogate id, materialized to stay stable across passes. Pass `n_rows` if known.
        """
        n_rows = clean.count() if n_rows is None else n_rows
        order_by = ("sale_date", *ids)
        keys_df = clean.select(*dict.fromkeys(["item_id", *order_by]))
        pool = SamplePool.of(keys_df, n_rows, BLOCK_ROWS.of(clean.sparkSession))
        if not has_skewed_key(clean, ids, n_rows, pool):
            return cls(clean, n_rows, order_by, pool=pool)
        with_surrogate_id = in_scratch(
            clean.withColumn(_COPY_ID, F.monotonically_increasing_id())
        )
        return cls(
            with_surrogate_id, n_rows, (*order_by, *DUPLICATE_ORDER, _COPY_ID), ()
        )

    def ordered(self, *keys: str) -> OrderedRows:
        """Order the sales within each group of `keys`, or globally if no keys are given."""
        pool = self.pool if set(keys) <= {"item_id"} else None
        return OrderedRows.of(
            self.rows, self.order_by, keys, self.then_by, self.n_rows, pool=pool
        )


def with_sales_history(
    sales: SalesInTime,
    mean_scope: MeanScope = "table",
    history: HistorySpec = HistorySpec(),
    store: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Add `row_pos`, per-item lags and forward-filled rolling means to clean sales.

    With scope 'item' the mean covers the item's own previous sales. With 'table' it averages the
    first lag over adjacent rows across all items, which tracks recent chain-wide demand.

    `store` is called after the final shuffle, and the result is built on the DataFrame it returns.
    """
    if mean_scope not in ("table", "item"):
        raise ValueError(
            f"The scope of the mean is 'table' or 'item', not {mean_scope!r}"
        )

    window_sizes = {mean_name(size): size for size in history.windows}
    temp_cols = {lag_name(1)} - set(history.names)
    if mean_scope == "table" and should_use_blocks(
        sales.rows.sparkSession, sales.n_rows
    ):
        return add_history_in_blocks(
            sales.rows,
            sales.n_rows,
            key="item_id",
            order_by=sales.order_by,
            then_by=sales.then_by,
            value=UNITS,
            lags={lag_name(offset): offset for offset in (1, *history.lags)},
            averaged=lag_name(1),
            sizes=window_sizes,
            position="row_pos",
            store=store,
            pool=sales.pool,
        ).drop(_COPY_ID, *temp_cols)

    def compute_item_history() -> DataFrame:
        by_item = sales.ordered("item_id")
        if mean_scope == "item":
            by_item = with_history(by_item, UNITS, history.lags, history.windows)
            by_item = reduce(OrderedRows.with_filled, window_sizes, by_item)
        else:
            by_item = with_history(by_item, UNITS, [1, *history.lags], means=())
        return by_item.with_tie_break(_COPY_NO).rows

    def build_global_order() -> tuple[OrderedRows, Column]:
        order = replace(sales, then_by=(_COPY_NO,)).ordered()
        return order, order.position()

    # Both orderings first scan a few columns of the materialized sales, so run them concurrently.
    df, (global_order, position) = run_concurrently(
        sales.rows.sparkSession, compute_item_history, build_global_order
    )
    numbered = global_order.holding(df).with_columns({"row_pos": position})
    store = store or (lambda x: x)
    with sized_for_sorting(df.sparkSession, sales.n_rows):
        if mean_scope == "item":
            df = store(numbered.rows)
        else:
            df = numbered.rows_with_filled_means(lag_name(1), window_sizes, store)
    return df.drop(_COPY_NO, _COPY_ID, *temp_cols)


@dataclass(frozen=True)
class DerivedFeatures:
    """Feature rows, the outlier fences that filtered them, and the counts used to fit the fences."""

    rows: DataFrame
    fences: list[Fence]
    combinations: DataFrame
    # Number of sales sorted to build `rows`, including outliers and unused periods.
    n_sales: int


def derive_features(
    clean: DataFrame,
    mean_scope: MeanScope = "table",
    val_period: int = VAL_PERIOD,
    test_period: int = TEST_PERIOD,
    fences_before: int | None = None,
    history: HistorySpec = HistorySpec(),
    ids: Sequence[str] = ("row_id",),
    store: Callable[[DataFrame], DataFrame] | None = None,
) -> DerivedFeatures:
    """Add features and `split` to materialized clean sales, dropping outliers and unused periods.

    Lags and rolling means are computed before filtering, so outliers still contribute to them.
    Outlier fences are fitted on all rows, or only on periods before `fences_before` to avoid
    holdout leakage. For `store`, see `with_sales_history`.
    """
    fit_df = (
        clean if fences_before is None else clean.filter(F.col(PERIOD) < fences_before)
    )
    combinations = count_combinations(fit_df)
    [(n_combinations, n_fit_rows)] = combinations.agg(
        F.count("*"), total("n")
    ).collect()
    n_sales = n_fit_rows if fences_before is None else clean.count()
    history_df, fences = run_concurrently(
        clean.sparkSession,
        lambda: with_sales_history(
            SalesInTime.of(clean, ids, n_sales), mean_scope, history, store
        ),
        lambda: fit_fences_from_counts(combinations, size=n_combinations),
    )
    features_df = (
        with_calendar(history_df)
        .fillna(0.0, subset=[*history.names, STOCK_DAYS])
        .withColumn("log_item_price", log_feature(F.col("item_price")))
        .withColumn("split", period_split(test_period, val_period))
        .filter(within_fences(fences) & F.isnotnull("split"))
    )
    return DerivedFeatures(features_df, fences, combinations, n_sales)
