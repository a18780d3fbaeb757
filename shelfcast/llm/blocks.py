"""Partition documents into size-bounded blocks and count each block's keys across the corpus."""

import math
from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.arrays import mix64, run_offsets
from shelfcast.llm.packing import (
    pack_narrow,
    pack_varints,
    unpack_narrow,
    unpack_varints,
)
from shelfcast.llm.skew import group_round_robin
from shelfcast.runtime import ConfigLimit

# Bytes of text that a task processes at a time. A task needs roughly 40x this much memory.
BLOCK_BYTES = ConfigLimit("spark.shelfcast.llm.blockBytes", 4 * 2**20)

_ROW_OVERHEAD_BYTES = 32
_MIN_BLOCK_BYTES = 2**18


class KeySpace(NamedTuple):
    """Hashed keys of `width` bytes, partitioned into `n_shards` equal ranges."""

    width: int
    n_shards: int

    def keys(self, hashes: np.ndarray) -> np.ndarray:
        return mix64(hashes) >> (64 - 8 * self.width)

    def shards(self, keys: np.ndarray) -> np.ndarray:
        return ((keys >> (8 * self.width - 32)) * self.n_shards >> 32).view(np.int64)


def build_key_space(n_keys: int, extra_bits: int, n_shards: int) -> KeySpace:
    """Size keys for a collision rate of at most 1 in `2 ** extra_bits`, capped at 64 bits."""
    return KeySpace(
        min(8, max(4, math.ceil((n_keys.bit_length() + extra_bits) / 8))), n_shards
    )


@dataclass(frozen=True)
class Blocks:
    """Rows hash-partitioned by ID, so each row's `block` is stable across task retries."""

    rows: DataFrame
    count: int
    n_rows: int
    n_bytes: int

    @classmethod
    def of_texts(cls, texts: DataFrame) -> "Blocks":
        total_bytes = F.sum(F.octet_length("text").cast("long") + _ROW_OVERHEAD_BYTES)
        [(n_rows, n_bytes)] = texts.agg(F.count("*"), total_bytes).collect()
        return cls.sized(texts, "doc_id", n_rows, n_bytes or 0)

    @classmethod
    def sized(cls, df: DataFrame, key_col: str, n_rows: int, n_bytes: int) -> "Blocks":
        spark = df.sparkSession
        parallelism = min(
            spark.sparkContext.defaultParallelism, n_bytes // _MIN_BLOCK_BYTES
        )
        n_blocks = max(1, parallelism, math.ceil(n_bytes / BLOCK_BYTES.of(spark)))
        with_block_id = df.withColumn(
            "block", F.pmod(F.xxhash64(key_col), F.lit(n_blocks))
        )
        return cls(with_block_id, n_blocks, n_rows, n_bytes)

    def apply(
        self,
        func: Callable[[pa.Table, pa.Table], pa.Table],
        other: DataFrame,
        schema: str,
    ) -> DataFrame:
        """Cogroup the rows with `other` by `block` and apply `func` to each pair of groups."""
        left, right = (
            group_round_robin(df, "block", self.count) for df in (self.rows, other)
        )
        return left.cogroup(right).applyInArrow(func, schema)

    def count_keys(
        self, key_func: Callable[[pa.Table], np.ndarray], space: KeySpace
    ) -> DataFrame:
        """Count keys across all blocks and return the global counts for each block's keys.

        Keys are pre-aggregated per block, so a hot key costs no more than a rare one. The output
        contains counts but no keys; use `lookup_key_counts` to map the counts back to their keys.
        """

        def count_block_keys(block: pa.Table) -> pa.Table:
            keys, counts = np.unique(key_func(block), return_counts=True)
            shards = space.shards(keys)
            bounds = run_offsets(shards)
            return pa.table(
                {
                    "block": pa.repeat(block["block"][0], len(bounds) - 1),
                    "shard": shards[bounds[:-1]],
                    "keys": pack_narrow(keys, bounds, space.width),
                    "counts": pack_varints(counts, bounds),
                }
            )

        def merge_counts(shard: pa.Table) -> pa.Table:
            keys, bounds = unpack_narrow(shard["keys"], space.width)
            codes = pd.factorize(keys)[0]
            totals = np.bincount(codes, unpack_varints(shard["counts"]))[codes]
            routing_keys = shard.select(["block", "shard"])
            return routing_keys.append_column("totals", pack_varints(totals, bounds))

        blocks = group_round_robin(self.rows, "block", self.count)
        partial_counts = blocks.applyInArrow(
            count_block_keys, "block long, shard long, keys binary, counts binary"
        )
        shards = group_round_robin(partial_counts, "shard", space.n_shards)
        return shards.applyInArrow(
            merge_counts, "block long, shard long, totals binary"
        )


def lookup_key_counts(keys: np.ndarray, global_counts: pa.Table) -> np.ndarray:
    """Return the corpus-wide count of each key that a block emitted in `count_keys`."""
    totals = unpack_varints(global_counts.sort_by("shard")["totals"])
    return totals[np.unique(keys, return_inverse=True)[1]]
