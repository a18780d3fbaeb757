"""Per-task helpers for sorting rows that are shuffled as columnar Arrow blocks.

A block holds the rows that one task sends to one partition, so Spark shuffles and sorts a few
blocks instead of individual rows. All sorts are ascending with nulls last.

This module is serialized to the executors with the task, so it imports nothing from this package.
"""

from collections.abc import Iterable, Iterator, Sequence
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_SCHEMA = "part int, block binary"


def rebatch(batches: Iterable[pa.RecordBatch], n_rows: int) -> Iterator[pa.RecordBatch]:
    """Combine the input into batches of about `n_rows` rows."""
    buffered, n_buffered = [], 0
    for batch in batches:
        buffered.append(batch)
        n_buffered += len(batch)
        if n_buffered >= n_rows:
            combined = pa.concat_batches(buffered)
            buffered = []
            n_buffered = 0
            yield combined
    if n_buffered:
        yield pa.concat_batches(buffered)


def pack_blocks(
    rows: pa.RecordBatch, partition_ids: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Serialize the rows into one compressed Arrow block per target partition."""
    order = np.argsort(
        partition_ids.astype(np.min_scalar_type(partition_ids.max())), kind="stable"
    )
    starts = np.flatnonzero(np.diff(partition_ids[order], prepend=-1)).tolist()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    for start, end in pairwise([*starts, len(rows)]):
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, rows.schema, options=options) as writer:
            writer.write_batch(rows.take(order[start:end]))
        partition_id = pa.array([partition_ids[order[start]]], pa.int32())
        yield pa.record_batch(
            {"part": partition_id, "block": [sink.getvalue().to_pybytes()]}
        )


def unpack_blocks(
    batches: Iterable[pa.RecordBatch], order_by: Sequence[str]
) -> pa.RecordBatch:
    """Deserialize all blocks into a single batch sorted by `order_by`."""
    options = pa.ipc.IpcReadOptions(use_threads=False)
    blocks = (block.as_buffer() for batch in batches for block in batch["block"])
    streams = (pa.ipc.open_stream(block, options=options) for block in blocks)
    rows = pa.concat_batches([stream.read_next_batch() for stream in streams])
    return rows.take(_order(rows.select(order_by)))


def assign_slice_ids(rows: pa.RecordBatch, cuts: pa.Table) -> np.ndarray:
    """Return each row's slice ID: the number of boundaries in `cuts` at or before its sort key."""
    if not len(cuts):
        return np.zeros(len(rows), np.int32)
    keys = rows.select(cuts.column_names)
    key_table = pa.Table.from_batches([keys]).cast(cuts.schema)
    # The sort is stable, so a row equal to a boundary sorts after it.
    order = _order(pa.concat_tables([cuts, key_table]).combine_chunks())
    slice_ids = np.empty(len(order), np.int32)
    slice_ids[order] = np.cumsum(order < len(cuts))
    return slice_ids[len(cuts) :]


def positions_in_runs(keys: pa.Array, slice_ids: np.ndarray) -> np.ndarray:
    """Return each row's zero-based position among consecutive rows with the same key and slice."""
    codes = keys.dictionary_encode(null_encoding="encode").indices.to_numpy()
    is_run_start = np.append(
        True, (codes[1:] != codes[:-1]) | (slice_ids[1:] != slice_ids[:-1])
    )
    indices = np.arange(len(keys), dtype=np.int32)
    return indices - np.maximum.accumulate(indices * is_run_start)


def lag_by_key(
    values: pa.Array,
    keys: pa.Array,
    slice_ids: np.ndarray,
    positions: np.ndarray,
    lookback: pa.RecordBatch,
    offset: int,
) -> pa.Array:
    """Lag `values` by `offset` rows within each key. Rows with a null key get null.

    `lookback` has one row per slice, with the `keys` and `values` preceding it, most recent first.
    """
    indices = np.arange(len(values)) - offset
    found = positions >= offset
    pending = np.flatnonzero(~found)
    bounds = lookback["keys"].offsets.to_numpy()
    entries = bounds[slice_ids[pending]] + offset - 1 - positions[pending]
    in_bounds = entries < bounds[slice_ids[pending] + 1]
    pending = pending[in_bounds]
    entries = entries[in_bounds]
    same_key = pc.equal(lookback["keys"].values.take(entries), keys.take(pending))
    indices[pending], found[pending] = len(values) + entries, np.asarray(
        same_key.fill_null(False)
    )
    indices = pa.array(indices, mask=~found | np.asarray(keys.is_null()))
    return pa.concat_arrays([values, lookback["values"].values]).take(indices)


def forward_filled_mean(values: pa.Array, size: int) -> pa.Array:
    """Return the trailing mean over `size` rows, forward-filled where the window has a null."""
    padded = pa.concat_arrays([pa.nulls(size, values.type), values])
    total = reduce(
        pc.add, (padded.slice(size - lag, len(values)) for lag in range(size))
    )
    return pc.fill_null_forward(pc.divide(total.cast(pa.float64()), size))


def _order(keys: pa.RecordBatch | pa.Table) -> np.ndarray:
    sort_keys = [(name, "ascending") for name in keys.column_names]
    return pc.sort_indices(keys, sort_keys).to_numpy().view(np.int64)
