"""Test sliced windows against Python loops, with tiny slices that put most rows at a boundary."""

from collections import Counter, defaultdict

import pytest
from hypothesis import HealthCheck, example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shelfcast.operators.features import with_history, with_rolling_means
from shelfcast.operators.ordered import OrderedRows, slice_at_positions, take_first_rows
from shelfcast.operators.slices import Slices
from shelfcast.runtime import MIN_SLICE_ROWS, create_local_df
from tests.comparing import collect_sorted_rows

ORDER_COLUMNS = ["day", "id"]

tables = st.lists(
    st.tuples(
        st.sampled_from(["hot", "hot", "hot", "cold", "", None]),
        st.sampled_from([1, 2, 2, 2, 3, None]),
        st.none() | st.integers(-5, 50).map(float) | st.integers(0, 3).map(float),
    ),
    min_size=25,
    max_size=150,
)
hypothesis_settings = settings(
    max_examples=5,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
LONG_NULL_RUN_ROWS = (
    [("hot", 1, 3.0)] * 3 + [("hot", 2, None)] * 60 + [("hot", None, 9.0)] * 2
)


@pytest.fixture(autouse=True)
def tiny_slices(configure):
    configure(MIN_SLICE_ROWS.key, "1")


def make_df_and_sorted_rows(spark, table):
    """Return the rows as a shuffled DataFrame and as a list sorted by day (nulls last) and id."""
    rows = [((index * 37) % 151, *row) for index, row in enumerate(table)]
    df = create_local_df(
        spark, rows, "id bigint, item string, day int, y double"
    ).repartition(3)
    return df, sorted(rows, key=lambda row: (row[2] is None, row[2], row[0]))


def last_non_null(values):
    return next((value for value in reversed(values) if value is not None), None)


@hypothesis_settings
@given(table=tables)
@example(table=LONG_NULL_RUN_ROWS)
@pytest.mark.parametrize("keys", [[], ["item"]])
def test_positions_lags_and_forward_fill_match_reference(spark, keys, table):
    df, rows = make_df_and_sorted_rows(spark, table)
    history_by_key, expected = defaultdict(list), []
    for row_id, item, _, y in rows:
        history = history_by_key[item if keys else "all"]
        padded = [None] * 3 + ([] if keys and item is None else history)
        expected.append(
            (row_id, len(history), padded[-1], padded[-3], last_non_null([*padded, y]))
        )
        history.append(y)

    ordered = (
        OrderedRows.of(df, ORDER_COLUMNS, keys)
        .with_position("at")
        .with_lags("y", {"a": 1, "c": 3})
    )
    result = ordered.with_filled("y", "filled").rows
    assert result.columns == [*df.columns, "at", "a", "c", "filled"]
    assert collect_sorted_rows(result.select("id", "at", "a", "c", "filled")) == sorted(
        expected
    )


@hypothesis_settings
@given(table=tables, size=st.integers(1, 4))
@example(table=LONG_NULL_RUN_ROWS, size=3)
@example(table=[("hot", 1, float(n * n)) for n in range(20)], size=4)
def test_forward_filled_rolling_mean_matches_reference(spark, table, size):
    df, rows = make_df_and_sorted_rows(spark, table)
    values, means, expected = [None] * size, [], []
    for row_id, _, _, y in rows:
        values.append(y)
        means.append(None if None in values[-size:] else sum(values[-size:]) / size)
        expected.append((row_id, last_non_null(means)))

    result = OrderedRows.of(df, ORDER_COLUMNS).rows_with_filled_means(
        "y", {"mean": size}
    )
    assert collect_sorted_rows(result.select("id", "mean")) == sorted(expected)


@hypothesis_settings
@given(table=tables, positions=st.sets(st.integers(0, 24), min_size=1, max_size=5))
def test_slice_boundaries_match_requested_positions(spark, table, positions):
    df, rows = make_df_and_sorted_rows(spark, table)
    slices = slice_at_positions(df, ORDER_COLUMNS, sorted(positions), len(rows))
    slice_ids = [
        sum(row_pos >= boundary for boundary in positions)
        for row_pos in range(len(rows))
    ]
    expected = [
        (row[0], slice_id, slice_id >= 1)
        for row, slice_id in zip(rows, slice_ids, strict=True)
    ]
    assert collect_sorted_rows(
        slices.tag(df, "n").select("id", "n", slices.begun(1)), "id"
    ) == sorted(expected)


def test_rolling_mean_spans_items_only_at_table_scope(spark):
    sales = zip(
        "ABABABACB", [1.0, 10.0, 2.0, 20.0, 3.0, 30.0, 4.0, 100.0, 40.0], strict=True
    )
    rows = [(row_id, *sale) for row_id, sale in enumerate(sales)]
    df = create_local_df(spark, rows, "id int, item string, y double")

    by_item_df = with_history(OrderedRows.of(df, ["id"], ["item"]), "y").rows
    item_means = [row.rolling_mean_3 for row in by_item_df.orderBy("id").collect()]
    assert item_means == [None] * 6 + [2.0, None, 20.0]

    by_table_df = with_rolling_means(OrderedRows.of(by_item_df, ["id"]), "lag_1").rows
    table_means = [row.rolling_mean_3 for row in by_table_df.orderBy("id").collect()]
    assert table_means == [None] * 4 + [13 / 3, 32 / 3, 25 / 3, None, None]


@pytest.mark.parametrize("keys", [[], ["item"]])
@pytest.mark.parametrize("crowded", [7, None])
def test_skewed_key_or_day_is_split_across_slices(spark, keys, crowded):
    skewed_col = F.when(F.col("id") % 3 == 0, F.lit(crowded).cast("bigint")).otherwise(
        F.col("id") % 997
    )
    df = spark.range(60_000).withColumns({"item": skewed_col, "day": skewed_col})
    slices = Slices.balanced(df, ORDER_COLUMNS, keys)
    slice_sizes = Counter(
        tuple(row) for row in slices.tag(df, "n").select(*keys, "n").collect()
    )
    assert max(slice_sizes.values()) < 60_000 / 12


def test_unskewed_keys_are_not_split(spark):
    df = spark.range(60_000).withColumns({"item": F.col("id") % 997, "day": F.lit(1)})
    assert not Slices.balanced(df, ORDER_COLUMNS, ["item"]).cuts


def test_take_first_rows_sorts_nulls_last(spark):
    df, _ = make_df_and_sorted_rows(
        spark, [("a", None, 1.0), ("b", 2, 2.0), ("c", 1, 3.0)]
    )
    assert [
        (row.at, row.item)
        for row in take_first_rows(df, ORDER_COLUMNS, 7, "at").collect()
    ] == [
        (0, "c"),
        (1, "b"),
        (2, "a"),
    ]
