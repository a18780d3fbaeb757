"""Per-key lags and global rolling means for tables too large for efficient window functions.

Window functions shuffle, sort and buffer individual rows, once for each of the two sort orders.
This module packs rows into columnar blocks once and keeps that format through both shuffles. A task
holds one partition of about `BLOCK_ROWS` rows at a time, regardless of table size or key skew.
"""

import math
from collections.abc import Callable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.operators import row_blocks
from shelfcast.operators.ordered import RANK, SLICE, OrderedRows, merge_slice_boundaries
from shelfcast.operators.row_blocks import BLOCK_SCHEMA
from shelfcast.operators.slices import SamplePool, Slices
from shelfcast.runtime import (
    BLOCK_ROWS,
    batching_by_rows,
    parallelism,
    run_concurrently,
    sized_for_sorting,
)
from shelfcast.schemas import DOUBLE, INT, LONG, build_schema, get_column_types

cloudpickle.register_pickle_by_value(row_blocks)

_PART, _TIE = "_part", "_tie"
# Partitions are hashed to tasks, so load is only balanced when each task gets several.
_PARTS_PER_TASK = 4
_RETURNED_ROWS = 30_000
# The shuffle can be all-to-all, so more partitions would make blocks too small to be efficient.
_MAX_PARTS = 4_096


def should_use_blocks(spark: SparkSession, n_rows: int) -> bool:
    """Return whether block-based sorting is faster than window functions for `n_rows` rows."""
    return 1 < n_rows / BLOCK_ROWS.of(spark) <= _MAX_PARTS


def add_history_in_blocks(
    df: DataFrame,
    n_rows: int,
    key: str,
    order_by: Sequence[str],
    then_by: Sequence[str],
    value: str,
    lags: Mapping[str, int],
    averaged: str,
    sizes: Mapping[str, int],
    position: str,
    store: Callable[[DataFrame], DataFrame] | None,
    pool: SamplePool | None = None,
) -> DataFrame:
    """Add per-key `lags` of `value`, plus each row's global `position` and rolling means.

    Equivalent to `OrderedRows.with_lags`, then `with_position` and `rows_with_filled_means` on the
    lag column `averaged`. `df` is scanned several times, and the output of `store` at least twice.
    Without `store`, each read of the result shuffles the rows once. If `pool` is given, it supplies
    the samples for the slice boundaries of both sort orders.
    """
    spark = df.sparkSession
    partition_rows = BLOCK_ROWS.of(df.sparkSession)
    n_partitions = max(
        _PARTS_PER_TASK * parallelism(spark), math.ceil(n_rows / partition_rows)
    )

    def plan_key_slices() -> tuple[pa.Table, pa.RecordBatch]:
        by_key = OrderedRows.of(
            df, order_by, [key], then_by, n_rows, partition_rows, pool
        )
        lookback_df = by_key.values_before_slices(value, max(lags.values()))
        array_cols = F.col("before.group")[key].alias("keys"), F.col(
            "before.value"
        ).alias("values")
        [lookback] = (
            lookback_df.select(*array_cols).toArrow().combine_chunks().to_batches()
        )
        return by_key.slices.first_keys(spark).toArrow(), lookback

    def plan_global_slices() -> pa.Table:
        slices = Slices.balanced(df, order_by, (), n_rows, partition_rows, pool)
        return slices.first_keys(spark).toArrow()

    (key_bounds, lookback), global_bounds = run_concurrently(
        spark, plan_key_slices, plan_global_slices
    )
    base_types = get_column_types(df.schema) | dict.fromkeys(
        lags, df.schema[value].dataType
    )
    added_types = {
        position: LONG,
        **dict.fromkeys(sizes, DOUBLE),
        SLICE: INT,
        RANK: INT,
    }
    names = list(base_types)
    types = base_types | added_types
    edge_types = {name: types[name] for name in (SLICE, RANK, averaged, *sizes)}

    def partition_into_blocks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for rows in row_blocks.rebatch(batches, partition_rows):
            slice_ids = row_blocks.assign_slice_ids(rows, key_bounds)
            partition_ids = (rows[_PART].to_numpy() + slice_ids) % n_partitions
            rows = rows.drop_columns(_PART).append_column(SLICE, pa.array(slice_ids))
            yield from row_blocks.pack_blocks(rows, partition_ids)

    def add_lags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = row_blocks.unpack_blocks(batches, [key, *order_by, *then_by])
        slice_ids = rows[SLICE].to_numpy()
        run_positions = row_blocks.positions_in_runs(rows[key], slice_ids)
        columns = {name: rows[name] for name in names if name not in lags} | {
            _TIE: run_positions
        }
        for name, offset in lags.items():
            columns[name] = row_blocks.lag_by_key(
                rows[value], rows[key], slice_ids, run_positions, lookback, offset
            )
        partition_ids = row_blocks.assign_slice_ids(rows, global_bounds)
        yield from row_blocks.pack_blocks(pa.record_batch(columns), partition_ids)

    def add_rolling_means(
        group_key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        rows = row_blocks.unpack_blocks(batches, [*order_by, _TIE])
        ranks = np.arange(1, len(rows) + 1, dtype=np.int32)
        edge_size = max([*sizes.values(), 2]) - 1
        columns = {name: rows[name] for name in names} | {
            position: np.arange(len(rows))
        }
        for name, window_size in sizes.items():
            columns[name] = row_blocks.forward_filled_mean(rows[averaged], window_size)
        columns[SLICE] = np.full(len(rows), group_key[0].as_py(), np.int32)
        columns[RANK] = pa.array(
            ranks, mask=(ranks > edge_size) & (ranks <= len(rows) - edge_size)
        )
        yield from pa.table(columns).to_batches(_RETURNED_ROWS)

    def select_edge_rows(
        group_key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for rows in add_rolling_means(group_key, batches):
            yield rows.select(list(edge_types)).filter(rows[RANK].is_valid())

    by_slice = (
        df.withColumn(_PART, F.pmod(F.hash(key), F.lit(n_partitions)))
        .mapInArrow(partition_into_blocks, BLOCK_SCHEMA)
        .groupBy("part")
        .applyInArrow(add_lags, BLOCK_SCHEMA)
        .groupBy("part")
    )
    sliced_df = by_slice.applyInArrow(add_rolling_means, build_schema(**types))
    n_slices = len(global_bounds) + 1
    if store is None:
        edges_df = by_slice.applyInArrow(select_edge_rows, build_schema(**edge_types))
        return merge_slice_boundaries(
            sliced_df, n_slices, averaged, sizes, position, edges_df
        )
    with sized_for_sorting(spark, n_rows), batching_by_rows(spark):
        return merge_slice_boundaries(
            store(sliced_df), n_slices, averaged, sizes, position
        )
