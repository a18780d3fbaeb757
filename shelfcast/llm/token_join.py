"""Join every token of a corpus to a sharded model and sum the results per document.

Tokens are packed by document and routed to the shard that holds their n-gram, producing one partial
sum per document and shard. A hot shard, such as one holding a very common phrase, is replicated
into several lanes, and documents are hash-partitioned across those lanes.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.arrays import (
    lengths_to_offsets,
    mix64,
    segment_ids,
    chunk_ranges,
    run_offsets,
    sums,
)
from shelfcast.llm.blocks import BLOCK_BYTES
from shelfcast.llm.packing import pack_varints, group_by_destination, unpack_varints
from shelfcast.llm.skew import group_round_robin
from shelfcast.llm.words import rebatch_by_bytes
from shelfcast.runtime import ConfigLimit

# Target number of tokens that one task joins to one shard.
LANE_TOKENS = ConfigLimit("spark.shelfcast.llm.laneTokens", 8_000_000)

# Fraction of documents sampled to size the lanes. Does not affect results.
_LOAD_SAMPLE_FRACTION = 0.02
_MIN_LANE_TOKENS = 100_000
_TOKENS_PER_BATCH = 2**17
# Floats are summed in fixed point at this resolution, so sums are exact in any order.
_FIXED_POINT_UNIT = 2.0**-30


class Tokens(NamedTuple):
    """The tokens of a batch of texts, with each token's target shard and lookup codes."""

    shards: np.ndarray
    codes: Sequence[np.ndarray]
    bounds: np.ndarray


class ShardedModel(NamedTuple):
    """A model stored as `rows` with a `shard` column, along with its token lookup functions.

    `open_shard` takes one shard's rows (possibly empty) and returns a lookup function. That takes
    `order` code columns and returns one array per entry of `measures`, which maps names to `int`
    or `float`.
    """

    rows: DataFrame
    n_shards: int
    order: int
    tokens_of: Callable[[pa.Array], Tokens]
    open_shard: Callable[[pa.Table], Callable[..., Sequence[np.ndarray]]]
    measures: Mapping[str, type]


def sum_over_tokens(texts: DataFrame, model: ShardedModel) -> DataFrame:
    """Return one row per `doc_id` with `n_tokens` and the sum of each measure over its tokens."""
    lane_offsets = lengths_to_offsets(_lanes_per_shard(texts, model))
    n_lanes = int(lane_offsets[-1])
    measures = {"n_tokens": int, **model.measures}
    open_shard = model.open_shard
    code_cols = _code_column_names(model.order)

    def replicate_to_lanes(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shard = batch["shard"].to_numpy()
            start = lane_offsets[shard]
            end = lane_offsets[shard + 1]
            for replica in range((end - start).max(initial=0)):
                yield batch.append_column("lane", pa.array(start + replica)).filter(
                    start + replica < end
                )

    def look_up_tokens(requests: pa.Table, shard: pa.Table) -> pa.Table:
        chunks = chunk_ranges(
            lengths_to_offsets(requests["n_tokens"].to_numpy()), _TOKENS_PER_BATCH
        ) or [(0, 0)]
        lookup_fn = open_shard(shard)
        return pa.concat_tables(
            _compute_partial_sums(requests[start:end], code_cols, lookup_fn, measures)
            for start, end in chunks
        )

    def merge_partial_sums(partial_sums: pa.Table) -> pa.Table:
        doc_ids, doc_index = np.unique(
            unpack_varints(partial_sums["doc_ids"]), return_inverse=True
        )
        totals = {name: np.zeros(len(doc_ids), np.int64) for name in measures}
        for name, total in totals.items():
            np.add.at(
                total, doc_index, _zigzag_decode(unpack_varints(partial_sums[name]))
            )
        return pa.table({"doc_id": doc_ids, **totals})

    def build_measure_ddl(sql_type: str) -> str:
        return ", ".join(f"{name} {sql_type}" for name in measures)

    shards = model.rows.mapInArrow(
        replicate_to_lanes, f"{model.rows.schema.toNullable().toDDL()}, lane long"
    )
    totals = (
        (F.sum(name) * _FIXED_POINT_UNIT if dtype is float else F.sum(name)).alias(name)
        for name, dtype in measures.items()
    )
    return (
        group_round_robin(
            _build_lookup_requests(texts, model, lane_offsets), "lane", n_lanes
        )
        .cogroup(group_round_robin(shards, "lane", n_lanes))
        .applyInArrow(
            look_up_tokens, f"batch long, doc_ids binary, {build_measure_ddl('binary')}"
        )
        .groupBy("batch")
        .applyInArrow(merge_partial_sums, f"doc_id long, {build_measure_ddl('long')}")
        .groupBy("doc_id")
        .agg(*totals)
    )


def _code_column_names(order: int) -> list[str]:
    return [f"codes_{lag}" for lag in range(order)]


def _lanes_per_shard(texts: DataFrame, model: ShardedModel) -> np.ndarray:
    spark = texts.sparkSession
    sample = _build_lookup_requests(
        texts.sample(_LOAD_SAMPLE_FRACTION, seed=0),
        model,
        np.arange(model.n_shards + 1),
    )
    token_counts = sample.groupBy("lane").agg(F.sum("n_tokens").alias("n")).toArrow()
    loads = np.zeros(model.n_shards)
    loads[token_counts["lane"].to_numpy()] = (
        token_counts["n"].to_numpy() / _LOAD_SAMPLE_FRACTION
    )
    tokens_per_core = max(
        loads.sum() / spark.sparkContext.defaultParallelism, _MIN_LANE_TOKENS
    )
    return np.maximum(
        np.ceil(loads / min(LANE_TOKENS.of(spark), tokens_per_core)), 1
    ).astype(int)


def _build_lookup_requests(
    texts: DataFrame, model: ShardedModel, lane_offsets: np.ndarray
) -> DataFrame:
    """Build one request row per text batch and lane, with a run of tokens for each document."""
    batch_bytes = BLOCK_BYTES.of(texts.sparkSession)
    tokenize = model.tokens_of
    code_cols = _code_column_names(model.order)
    n_lanes = np.diff(lane_offsets)

    def pack_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches, batch_bytes):
            tokens, doc_ids = tokenize(batch["text"]), batch["doc_id"].to_numpy()
            text_ids = segment_ids(tokens.bounds)
            salts = (mix64(doc_ids) >> 33).view(np.int64)
            token_lanes = (
                lane_offsets[tokens.shards] + salts[text_ids] % n_lanes[tokens.shards]
            )
            order, lanes, bounds = group_by_destination(token_lanes)
            text_ids = text_ids[order]
            runs = run_offsets(text_ids, segment_ids(bounds))
            request_bounds = np.searchsorted(runs, bounds)
            packed_codes = (
                pack_varints(column[order], bounds) for column in tokens.codes
            )
            yield pa.record_batch(
                {
                    "batch": np.full(len(lanes), doc_ids[0]),
                    "lane": lanes,
                    "n_tokens": np.diff(bounds),
                    "doc_ids": pack_varints(
                        doc_ids[text_ids[runs[:-1]]], request_bounds
                    ),
                    "run_lengths": pack_varints(np.diff(runs), request_bounds),
                    **dict(zip(code_cols, packed_codes)),
                }
            )

    binary_ddl = ", ".join(
        f"{name} binary" for name in ("doc_ids", "run_lengths", *code_cols)
    )
    schema = f"batch long, lane long, n_tokens long, {binary_ddl}"
    return texts.select("doc_id", "text").mapInArrow(pack_requests, schema)


def _compute_partial_sums(
    requests: pa.Table,
    code_cols: Sequence[str],
    lookup_fn: Callable[..., Sequence[np.ndarray]],
    measures: Mapping[str, type],
) -> pa.Table:
    runs = lengths_to_offsets(unpack_varints(requests["run_lengths"]))
    request_bounds = np.searchsorted(
        runs, lengths_to_offsets(requests["n_tokens"].to_numpy())
    )
    token_values = [
        np.ones(runs[-1], bool),
        *lookup_fn(*(unpack_varints(requests[name]) for name in code_cols)),
    ]
    result = requests.select(["batch", "doc_ids"])
    for (name, dtype), values in zip(measures.items(), token_values, strict=True):
        int_values = (
            np.rint(values / _FIXED_POINT_UNIT).astype(np.int64)
            if dtype is float
            else values
        )
        result = result.append_column(
            name, pack_varints(_zigzag_encode(sums(int_values, runs)), request_bounds)
        )
    return result


def _zigzag_encode(values: np.ndarray) -> np.ndarray:
    """Map 0, -1, 1, -2 to 0, 1, 2, 3, so that small negative numbers encode as short varints."""
    return (values << 1) ^ (values >> 63)


def _zigzag_decode(values: np.ndarray) -> np.ndarray:
    return (values >> 1) ^ -(values & 1)
