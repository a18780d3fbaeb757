"""Vector bin packing of documents into shards balanced by byte, token and row count.

Documents with identical text form a group, which is never split. Each group is placed in the shard
whose residual capacity has the highest dot product with the group's demand (Panigrahy et al.,
"Heuristics for Vector Bin Packing", 2011).

The few groups that fill a significant fraction of a shard are placed first. The rest are
hash-partitioned into lanes, and each lane packs into its share of every shard's residual capacity.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.corpus import (
    row_hash,
    text_digest,
    select_texts,
    token_count,
    join_decisions,
)
from shelfcast.llm.scratch import stored, workspace
from shelfcast.llm.skew import salted_join, with_total_before
from shelfcast.runtime import create_local_df
from shelfcast.sources.stages import write_stage

_DIMENSIONS = ("size", "n_tokens", "n_rows")
# A group is heavy if it exceeds 1 / _HEAVY_PARTS of a shard's capacity, so there are at most
# _HEAVY_PARTS * n_shards heavy groups per dimension.
_HEAVY_PARTS = 64
# Within one packing pass, a demand is bulky if it exceeds 1 / _BULKY_PARTS of a bin.
_BULKY_PARTS = 16
# Number of demands per bin deferred to the end of a packing pass.
_LATE_PER_BIN = 8
_PLACEMENT_SCHEMA = "digest binary, shard int"


def bin_packing_order(demands: np.ndarray, n_bins: int) -> np.ndarray:
    """Return the demand indices in packing order.

    Bulky demands come first by descending size, then most others in input order, then the rest by
    descending size. Interleaving long and short documents lets a bin that is ahead in one dimension
    catch up in the others. The sorted tail fine-tunes the balance of the first dimension.
    """
    descending = np.argsort(-demands[:, 0], kind="stable")
    is_bulky = (demands > demands.sum(axis=0) / (n_bins * _BULKY_PARTS)).any(axis=1)
    is_late = ~is_bulky & (
        np.arange(len(demands)) >= len(demands) - n_bins * _LATE_PER_BIN
    )
    unsorted = np.flatnonzero(~is_bulky & ~is_late)
    return np.concatenate(
        [descending[is_bulky[descending]], unsorted, descending[is_late[descending]]]
    )


def assign_bins(demands: np.ndarray, residual: np.ndarray) -> np.ndarray:
    """Return the bin for each demand, reducing each bin's `residual` capacity in place.

    The first dimension is the binding constraint: a demand goes to the highest-scoring bin it fits
    in, or else to the bin it overfills least. Ties go to the earlier demand and bin.
    """
    bins = np.empty(len(demands), np.int32)
    for index in bin_packing_order(demands, len(residual)):
        demand = demands[index]
        fits = residual[:, 0] >= demand[0]
        scores = (
            np.where(fits, residual @ demand, -np.inf) if fits.any() else residual[:, 0]
        )
        bins[index] = best_bin = scores.argmax()
        residual[best_bin] -= demand
    return bins


def assign_shards(
    docs: DataFrame,
    n_shards: int = 16,
    tokens_col: str | None = None,
    lane_groups: int = 4096,
) -> DataFrame:
    """Assign each row of `docs` a `shard` and a `slot` within it, both contiguous from 0.

    Also returns `doc_id`, `row_hash`, `size` (UTF-8 bytes of the text plus one for a separator),
    `n_tokens` and `text_crc32`, which readers can use to verify a shard. `tokens_col` names a token
    count column; if omitted, words are counted. Each lane packs about `lane_groups` groups.

    Slots are ordered by row hash, so a shard is read in shuffled order. Null and empty texts form
    one group. Duplicate rows each get a slot. A group larger than a shard is not split, and the
    other shards are balanced around it; with fewer groups than shards, some shards stay empty. Rows
    with a null `doc_id` are dropped, long texts are not truncated, other columns may have any name,
    and empty input gives an empty result.
    """
    if n_shards < 1 or lane_groups < 1:
        raise ValueError("There must be at least one shard, and one group in a lane")
    doc_stats = select_texts(
        docs, row_hash(), token_count(tokens_col).alias("n_tokens")
    ).withColumns(
        {
            "digest": text_digest(),
            "size": F.octet_length("text").cast("long") + 1,
            "text_crc32": F.crc32(F.col("text").cast("binary")),
        }
    )
    with workspace(docs.sparkSession) as store:
        rows = store(doc_stats.drop("text"))
        groups = store(
            rows.withColumn("n_rows", F.lit(1))
            .groupBy("digest")
            .agg(*(F.sum(name).alias(name) for name in _DIMENSIONS))
        )
        placement = _assign_groups_to_shards(groups, n_shards, lane_groups)
        assigned = stored(
            salted_join(rows, placement, "digest", ["doc_id"]).drop("digest")
        )
    one = F.lit(1).cast("long")
    with_slots = with_total_before(
        assigned, "slot", one, ["shard"], F.col("row_hash"), ["doc_id"]
    )
    return with_slots.select(
        "doc_id", "row_hash", "size", "n_tokens", "text_crc32", "shard", "slot"
    )


def shard_documents(
    docs: DataFrame, n_shards: int = 16, tokens_col: str | None = None
) -> DataFrame:
    """Add `shard` and `slot` from `assign_shards` to `docs`, replacing those columns if present."""
    return join_decisions(
        docs, assign_shards(docs, n_shards, tokens_col), "shard", "slot"
    )


def write_shards(
    sharded_docs: DataFrame, path: str, rows_per_file: int = 100_000
) -> DataFrame:
    """Write the documents partitioned by shard, with each file sorted by slot, and return them.

    Ranges of `rows_per_file` slots are spread across tasks, so no task writes a whole large shard.
    """
    df = sharded_docs.repartition("shard", F.floor(F.col("slot") / rows_per_file))
    return write_stage(
        df.sortWithinPartitions("shard", "slot"), path, partition_by=["shard"]
    )


def _assign_groups_to_shards(
    groups: DataFrame, n_shards: int, lane_groups: int
) -> DataFrame:
    [(n_groups, *totals)] = groups.agg(F.count("*"), *map(F.sum, _DIMENSIONS)).collect()
    capacity = np.array([max(total or 0, 1) / n_shards for total in totals])
    shares = (F.col(name) / float(limit) for name, limit in zip(_DIMENSIONS, capacity))
    is_heavy = F.greatest(*shares) > 1 / _HEAVY_PARTS

    def compute_demands(table: pa.Table) -> np.ndarray:
        return (
            np.column_stack([table[name].to_numpy() for name in _DIMENSIONS]) / capacity
        )

    heavy = groups.filter(is_heavy).toArrow().sort_by("digest")
    residual = np.ones((n_shards, len(_DIMENSIONS)))
    heavy_shards = assign_bins(compute_demands(heavy), residual)
    residual = np.maximum(residual, np.finfo(float).eps)
    residual_shares = residual / residual.sum(axis=0)

    def pack_lane(lane: pa.Table) -> pa.Table:
        lane = lane.sort_by("digest")
        demands = compute_demands(lane)
        # Rotate the shard order per lane so that tie-breaking does not favour any shard.
        shards = np.roll(np.arange(n_shards, dtype=np.int32), lane["lane"][0].as_py())
        bins = assign_bins(demands, residual_shares[shards] * demands.sum(axis=0))
        return pa.table({"digest": lane["digest"], "shard": shards[bins]})

    n_lanes = max(1, math.ceil(n_groups / lane_groups))
    light = groups.filter(~is_heavy).withColumn(
        "lane", F.pmod(F.xxhash64("digest"), F.lit(n_lanes))
    )
    heavy_rows = zip(heavy["digest"].to_pylist(), heavy_shards.tolist())
    packed = light.groupBy("lane").applyInArrow(pack_lane, _PLACEMENT_SCHEMA)
    return packed.unionByName(
        create_local_df(groups.sparkSession, heavy_rows, _PLACEMENT_SCHEMA)
    )
