"""Skew-tolerant left joins between a large fact table and lookup tables of unknown size."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, BinaryType, StringType

from shelfcast.functions.numeric import total
from shelfcast.operators.slices import has_skewed_key
from shelfcast.runtime import (
    BROADCAST_BYTES,
    MIN_SLICE_ROWS,
    SORTED_ROWS,
    checkpoint_df,
    parallelism,
)

_ROW_OVERHEAD_BYTES, _FIELD_BYTES = 32, 8
# Skewed keys are salted so that each bucket holds about a quarter of one task's rows.
_BUCKETS_PER_TASK = 4
_SAMPLE_ROWS_PER_BUCKET = 100
# Runs of duplicates are hash-partitioned, which only balances tasks if the runs are short.
_RUNS_PER_SLICE = 10
# Keys per 64-bit Bloom filter word, giving a false positive rate of about 5%.
_KEYS_PER_WORD = 8

_KEY = "_key"
_PIECES = "_pieces"
_SALT = "_salt"
_COPIES = "_copies"
_FIRST_COPY = "_first_copy"


@dataclass(frozen=True)
class Lookup:
    """A lookup table with its join keys and size statistics, computed once and reused in joins."""

    rows: DataFrame
    keys: tuple[str, ...]
    n_rows: int
    n_bytes: int

    @classmethod
    def stored(cls, rows: DataFrame, keys: Sequence[str]) -> "Lookup":
        """Build a lookup from a DataFrame that is cheap to rescan, such as a table on disk."""
        if not all(isinstance(field.dataType, AtomicType) for field in rows.schema):
            raise TypeError(
                "The size of a lookup with nested columns cannot be measured"
            )
        variable_bytes = [
            total(F.octet_length(field.name))
            for field in rows.schema
            if isinstance(field.dataType, StringType | BinaryType)
        ]
        fixed_bytes = F.count("*") * (
            _ROW_OVERHEAD_BYTES + _FIELD_BYTES * len(rows.columns)
        )
        [(n_rows, n_bytes)] = rows.agg(
            F.count("*"), sum(variable_bytes, fixed_bytes)
        ).collect()
        return cls(rows, tuple(keys), n_rows, n_bytes)

    @classmethod
    def computed(cls, rows: DataFrame, keys: Sequence[str]) -> "Lookup":
        """Build a lookup from an aggregation or join, checkpointing it to avoid recomputation."""
        return cls.stored(checkpoint_df(rows), keys)

    @property
    def is_small(self) -> bool:
        """Whether the measured size is within the broadcast threshold."""
        return self.n_bytes <= BROADCAST_BYTES.of(self.rows.sparkSession)

    @cached_property
    def is_crowded(self) -> bool:
        """Whether any join key is skewed, with too many rows for a single task."""
        return has_skewed_key(self.rows, self.keys, self.n_rows)

    @property
    def counted(self) -> DataFrame:
        """Deduplicated rows with their counts, so duplicates can be restored after the join."""
        return self.rows.groupBy(*self.rows.columns).agg(F.count("*").alias(_COPIES))


def attach(
    facts: DataFrame, *lookups: Lookup, spread_by: Sequence[str] = ("row_id",)
) -> DataFrame:
    """Left-join each lookup to `facts`. Duplicate lookup keys fan out; null keys never match.

    Small lookups are broadcast. Larger ones use a shuffle join in which skewed keys, including
    null, are salted with a hash of the `spread_by` columns. In both cases, the fan-out from a
    heavily duplicated lookup key is distributed across tasks.
    """
    joined, n_facts = facts, None
    for lookup in lookups:
        if lookup.is_small and lookup.is_crowded:
            with_counts = joined.join(
                F.broadcast(lookup.counted), list(lookup.keys), "left"
            )
            joined = _explode_duplicates(with_counts, lookup, spread_by)
        elif lookup.is_small:
            joined = joined.join(F.broadcast(lookup.rows), list(lookup.keys), "left")
        else:
            n_facts = facts.count() if n_facts is None else n_facts
            skewed_keys = _find_skewed_keys(facts, lookup.keys, n_facts)
            joined = _salted_join(joined, lookup, skewed_keys, spread_by)
    lookup_cols = [
        name
        for lookup in lookups
        for name in lookup.rows.columns
        if name not in lookup.keys
    ]
    return joined.select(*facts.columns, *lookup_cols)


def join_sparse_lookup(
    facts: DataFrame, lookup: Lookup, spread_by: Sequence[str] = ("row_id",)
) -> DataFrame:
    """Like `attach`, for a lookup that matches few fact rows. `facts` should be materialized.

    The keys of a large lookup are broadcast as a Bloom filter of bounded size, and only the fact
    rows that pass it are shuffled. The rest are guaranteed to have no match.
    """
    key_types = [df.select(*lookup.keys).dtypes for df in (facts, lookup.rows)]
    # Equal values of different types have different hashes.
    if lookup.is_small or key_types[0] != key_types[1]:
        return attach(facts, lookup, spread_by=spread_by)
    max_words = BROADCAST_BYTES.of(facts.sparkSession) // (
        _ROW_OVERHEAD_BYTES + 2 * _FIELD_BYTES
    )
    key_hash = F.xxhash64(*lookup.keys)
    word_index = F.pmod(
        key_hash, F.lit(max(1, min(lookup.n_rows // _KEYS_PER_WORD, max_words)))
    )
    first_bit, second_bit = (
        F.call_function("shiftleft", F.lit(1).cast("bigint"), bit_index.cast("int"))
        for bit_index in (
            F.shiftrightunsigned(key_hash, shift) % 64 for shift in (52, 58)
        )
    )
    mask = first_bit.bitwiseOR(second_bit)
    bloom_filter = checkpoint_df(
        lookup.rows.groupBy(word_index.alias("_word")).agg(
            F.bit_or(mask).alias("_bits")
        )
    )
    probed = facts.withColumn("_word", word_index).join(
        F.broadcast(bloom_filter), "_word", "left"
    )
    may_match = F.col("_bits").bitwiseAND(mask).eqNullSafe(mask)
    candidates, unmatched = (
        probed.filter(cond).select(*facts.columns) for cond in (may_match, ~may_match)
    )
    joined = attach(candidates, lookup, spread_by=spread_by)
    return joined.unionByName(unmatched, allowMissingColumns=True)


def cluster_by_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition and locally sort by `keys`, salting skewed keys across several partitions."""
    spark, n_rows = df.sparkSession, df.count()
    n_partitions = max(parallelism(spark), math.ceil(n_rows / SORTED_ROWS.of(spark)))
    n_partitions = min(n_partitions, n_rows // MIN_SLICE_ROWS.of(spark) + 1)
    return (
        df.withColumn(_KEY, F.struct(*keys))
        .join(F.broadcast(_find_skewed_keys(df, keys, n_rows)), _KEY, "left")
        .select(*df.columns, F.pmod(F.xxhash64(*df.columns), _PIECES).alias(_SALT))
        .repartition(n_partitions, *keys, _SALT)
        .sortWithinPartitions(*keys)
        .drop(_SALT)
    )


def _find_skewed_keys(facts: DataFrame, keys: Sequence[str], n_facts: int) -> DataFrame:
    """Return the keys that need more than one salt bucket, with their bucket counts.

    Each skewed key fills at least one bucket of the sample, so there are at most as many keys as
    buckets. The result therefore scales with cluster size rather than data size.
    """
    sample_size = (
        _SAMPLE_ROWS_PER_BUCKET * _BUCKETS_PER_TASK * parallelism(facts.sparkSession)
    )
    sample = facts.select(*keys).sample(min(1.0, sample_size / max(n_facts, 1)), seed=0)
    bucket_counts = sample.groupBy(*keys).agg(
        F.ceil(F.count("*") / _SAMPLE_ROWS_PER_BUCKET).alias(_PIECES)
    )
    skewed_keys = bucket_counts.filter(F.col(_PIECES) > 1).select(
        F.struct(*keys).alias(_KEY), _PIECES
    )
    return checkpoint_df(skewed_keys)


def _salted_join(
    facts: DataFrame, lookup: Lookup, skewed_keys: DataFrame, spread_by: Sequence[str]
) -> DataFrame:
    def with_bucket_count(df: DataFrame) -> DataFrame:
        keyed = df.withColumn(_KEY, F.struct(*lookup.keys))
        return keyed.join(F.broadcast(skewed_keys), _KEY, "left").fillna({_PIECES: 1})

    # The salt is deterministic, so a retried task sends its rows to the same partitions.
    row_salt = F.pmod(F.xxhash64(*spread_by), _PIECES)
    all_salts = F.explode(F.sequence(F.lit(0), F.col(_PIECES) - 1))
    left = with_bucket_count(facts).withColumn(_SALT, row_salt).drop(_KEY, _PIECES)
    right = (
        with_bucket_count(lookup.counted)
        .withColumn(_SALT, all_salts)
        .drop(_KEY, _PIECES)
    )
    # Force sort-merge: Spark estimates from compressed file sizes and may broadcast a large lookup.
    joined = left.join(right.hint("merge"), [*lookup.keys, _SALT], "left")
    return _explode_duplicates(joined.drop(_SALT), lookup, spread_by)


def _explode_duplicates(
    joined: DataFrame, lookup: Lookup, spread_by: Sequence[str]
) -> DataFrame:
    joined = joined.fillna({_COPIES: 1})
    if lookup.is_crowded:
        joined = _distribute_duplicates(joined, [*spread_by, *lookup.rows.columns])
    duplicate_index = F.explode(F.sequence(F.lit(1), F.col(_COPIES)))
    return joined.withColumn(_COPIES, duplicate_index).drop(_COPIES)


def _distribute_duplicates(joined: DataFrame, spread_by: Sequence[str]) -> DataFrame:
    """Split duplicate counts into runs and repartition, so no single task explodes them all."""
    spark = joined.sparkSession
    n_copies = F.col(_COPIES)
    run_length = F.lit(max(1, MIN_SLICE_ROWS.of(spark) // _RUNS_PER_SLICE))
    return (
        joined.withColumn(
            _FIRST_COPY, F.explode(F.sequence(F.lit(0), n_copies - 1, run_length))
        )
        .withColumn(_COPIES, F.least(n_copies - F.col(_FIRST_COPY), run_length))
        .repartition(parallelism(spark), *spread_by, _FIRST_COPY)
        .drop(_FIRST_COPY)
    )
