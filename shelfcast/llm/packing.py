"""Serialization of numeric arrays to and from binary columns.

The overhead of one Spark row per token would exceed the cost of processing it, so tasks emit one
row per destination with the values packed into binary columns. Packing and unpacking are vectorized
over whole columns, so Python overhead is independent of the row count.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from shelfcast.llm.arrays import lengths_to_offsets, run_offsets

ArrowColumn = pa.Array | pa.ChunkedArray


class Routing(NamedTuple):
    """The sort `order` and offsets (`bounds`) that group values into one row per destination."""

    order: np.ndarray
    destinations: np.ndarray
    bounds: np.ndarray


def group_by_destination(destinations: np.ndarray) -> Routing:
    """Group values by their non-negative destination, preserving order within each group."""
    downcast = destinations.astype(np.min_scalar_type(destinations.max(initial=0)))
    order = np.argsort(downcast, kind="stable")
    bounds = run_offsets(downcast[order])
    return Routing(order, downcast[order[bounds[:-1]]].astype(np.int64), bounds)


def flatten_bytes(column: ArrowColumn) -> tuple[np.ndarray, np.ndarray]:
    """Return a string or binary column's concatenated bytes and offsets. Nulls count as empty."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if len(column) == 0:
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def pack(values: np.ndarray, bounds: np.ndarray | None = None) -> pa.Array:
    """Pack the raw bytes of `values` into one row per segment, or one row if `bounds` is None."""
    bounds = np.array([0, len(values)]) if bounds is None else bounds
    offsets = pa.py_buffer(bounds.astype(np.int64) * values.itemsize)
    buffers = [None, offsets, pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers).cast(
        pa.binary()
    )


def unpack(column: ArrowColumn, dtype: type) -> np.ndarray:
    return flatten_bytes(column)[0].view(dtype)


def pack_narrow(values: np.ndarray, bounds: np.ndarray, width: int) -> pa.Array:
    """Like `pack`, for 64-bit values that fit into `width` bytes."""
    low_bytes = values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width]
    return pack(low_bytes.ravel(), bounds * width)


def unpack_narrow(column: ArrowColumn, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Decode a column written by `pack_narrow` into its values and row offsets."""
    data, bounds = flatten_bytes(column)
    padded = np.zeros((len(data) // width, 8), np.uint8)
    padded[:, :width] = data.reshape(-1, width)
    return padded.view("<u8").ravel(), bounds // width


def pack_varints(values: np.ndarray, bounds: np.ndarray | None = None) -> pa.Array:
    """Like `pack`, but varint-encoded (seven bits per byte), for integers that are mostly small."""
    values = values.astype(np.uint64)
    byte_lengths = np.ones(len(values), np.uint8)
    for shift in range(7, int(values.max(initial=0)).bit_length(), 7):
        byte_lengths += values >= np.uint64(1 << shift)
    offsets = lengths_to_offsets(byte_lengths)
    data = np.empty(offsets[-1], np.uint8)
    positions = offsets[:-1]
    while len(values):
        has_more = values > 127
        data[positions] = values.astype(np.uint8) | (has_more.view(np.uint8) << 7)
        pending_idx = np.flatnonzero(has_more)
        values = values[pending_idx] >> 7
        positions = positions[pending_idx] + 1
    return pack(data, None if bounds is None else offsets[bounds])


def unpack_varints(column: ArrowColumn) -> np.ndarray:
    data = flatten_bytes(column)[0]
    positions = np.flatnonzero(data < 128)
    values = data[positions].astype(np.int64)
    pending_idx = np.flatnonzero(data[positions - 1] > 127)
    positions = positions[pending_idx] - 1
    while len(pending_idx):
        values[pending_idx] = (values[pending_idx] << 7) | (data[positions] & 127)
        continuation_idx = np.flatnonzero(data[positions - 1] > 127)
        pending_idx = pending_idx[continuation_idx]
        positions = positions[continuation_idx] - 1
    return values
