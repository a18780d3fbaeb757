"""Range partitioning of an ordered table into slices that tasks can process independently."""

import json
import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

from shelfcast.runtime import MIN_SLICE_ROWS, checkpoint_df, parallelism

_TARGET_SLICE_ROWS = 4_000_000
# Slices are hash-partitioned across tasks, which is balanced only when each task gets several.
_SLICES_PER_TASK = 4
_SAMPLE_ROWS_PER_SLICE = 32
# Cap the size of per-slice summaries and of the boundary sample, regardless of table size.
_MAX_SLICES, _MAX_SAMPLE_ROWS = 2**16, 2**20

_SORT_KEY = "_sort_key"
_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def sort_key(columns: Sequence[str]) -> Column:
    """Build a comparable struct that orders rows by `columns`, ascending with nulls last."""
    fields = [
        field
        for name in columns
        for field in (F.isnull(name).alias(f"_no_{name}"), name)
    ]
    return F.struct(*fields)


def group_hash(keys: Sequence[str]) -> Column:
    """Hash the grouping keys, or return a constant if there are none."""
    return F.xxhash64(*keys) if keys else F.lit(0)


def as_json(value: Column) -> Column:
    """Serialize a struct to JSON that `constant_array` can parse losslessly."""
    return F.to_json(value, _JSON_OPTIONS)


def constant_array(items: Sequence[str], item_type: DataType) -> Column:
    """Parse JSON items into an array that Spark constant-folds to one literal at any length."""
    return F.from_json(
        F.lit(f"[{','.join(items)}]"), ArrayType(item_type), _JSON_OPTIONS
    )


@dataclass(frozen=True)
class SamplePool:
    """A random sample of about `n_rows` rows, shared by several steps to avoid table rescans."""

    rows: DataFrame
    n_rows: int

    @classmethod
    def of(cls, df: DataFrame, n_rows: int, slice_rows: int) -> "SamplePool":
        """Sample enough of the table's `n_rows` to detect skew and build slices of `slice_rows`."""
        n_slices = _slice_count(
            df.sparkSession, n_rows, min(slice_rows, _TARGET_SLICE_ROWS)
        )
        sample_size = _SAMPLE_ROWS_PER_SLICE * n_slices
        if n_slices < 2 or sample_size >= n_rows:
            return cls(df, n_rows)
        sample_df = checkpoint_df(
            df.sample(sample_size / n_rows, seed=0).repartition(1)
        )
        # Checkpointing loses the single-partition metadata, so each step would shuffle again.
        return cls(sample_df.coalesce(1), sample_size)


@dataclass(frozen=True)
class Slices:
    """Fixed range boundaries over the `key` columns; slice i starts at boundary i - 1.

    The boundaries are literals, so a row's slice depends only on that row. Unlike with
    `repartitionByRange`, the assignment is deterministic across passes and after executor loss.
    """

    key: StructType
    # The inclusive lower bound of every slice except the first, as JSON.
    cuts: tuple[str, ...] = ()
    # The `group_hash` of each group that spans a slice boundary.
    cut_groups: frozenset[int] = frozenset()

    @classmethod
    def balanced(
        cls,
        df: DataFrame,
        order_by: Sequence[str],
        keys: Sequence[str] = (),
        n_rows: int | None = None,
        slice_rows: int | None = None,
        pool: SamplePool | None = None,
    ) -> "Slices":
        """Split the table into similarly sized slices or, given `keys`, only the oversized groups.

        Boundaries are sampled from the full sort key, so they can also split a high-volume day.
        Sampling affects only load balancing, never results. `slice_rows` lowers the target maximum
        slice size. If `pool` is given, the sample is drawn from it.
        """
        columns = [*keys, *order_by]
        keys_df = df.select(*columns)
        n_rows = df.count() if n_rows is None else n_rows
        pool = pool or SamplePool(keys_df, n_rows)
        n_slices = _slice_count(
            df.sparkSession, n_rows, slice_rows or _TARGET_SLICE_ROWS
        )
        n_slices = min(n_slices, pool.n_rows)
        if n_slices < 2:
            return cls(keys_df.schema)

        stride = min(
            _SAMPLE_ROWS_PER_SLICE, min(pool.n_rows, _MAX_SAMPLE_ROWS) // n_slices
        )
        # Hashes are uniform over the 64-bit range, so this threshold samples the desired fraction.
        max_hash = stride * n_slices * (2**64 - 1) // pool.n_rows - 2**63
        entry = F.struct(
            sort_key(columns).alias("key"), group_hash(keys).alias("group")
        )
        sample_df = pool.rows.filter(F.xxhash64(*columns) <= max_hash).agg(
            F.sort_array(F.collect_set(entry)).alias("sample")
        )

        def is_slice_boundary(candidate: Column, index: Column) -> Column:
            same_group = F.get("sample", index - stride)["group"] == candidate["group"]
            return (F.pmod(index, F.lit(stride)) == 0) & same_group

        bounds_df = sample_df.select(F.inline(F.filter("sample", is_slice_boundary)))
        first_key = F.struct(*(F.col("key")[name].alias(name) for name in columns))
        bounds = bounds_df.select(as_json(first_key), "group").collect()
        cuts = tuple(cut for cut, _ in bounds)
        groups = frozenset(group for _, group in bounds)
        return cls(keys_df.schema, cuts, groups)

    def __len__(self) -> int:
        return len(self.cuts) + 1

    def first_keys(self, spark: SparkSession) -> DataFrame:
        """Return the slice boundaries as a DataFrame of the key columns."""
        return spark.range(0, 1, 1, 1).select(
            F.inline(constant_array(self.cuts, self.key))
        )

    def tag(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add each row's slice ID using a binary search unrolled into projections.

        Each step is a single sort key comparison. Comparing column by column would, with a few
        hundred slices, generate a method too large for the JVM to compile.
        """
        if not self.cuts:
            # Always 0. A plain literal would trigger Spark's unpartitioned window warning.
            return df.withColumn(
                output_col, F.pmod(F.hash(self.key.names[0]), F.lit(1))
            )
        df = df.withColumn(_SORT_KEY, sort_key(self.key.names))
        slice_id = F.lit(0)
        bounds = list(map(self._as_sort_key, self.cuts))
        key_type = df.schema[_SORT_KEY].dataType
        for level in reversed(range(len(bounds).bit_length())):
            midpoints = constant_array(
                bounds[2**level - 1 :: 2 ** (level + 1)], key_type
            )
            in_upper_half = F.when(
                F.col(_SORT_KEY) >= F.get(midpoints, slice_id), 1
            ).otherwise(0)
            df = df.withColumn(
                output_col, F.shiftleft(slice_id, 1).bitwiseOR(in_upper_half)
            )
            slice_id = F.col(output_col)
        return df.drop(_SORT_KEY)

    def begun(self, slice_id: int) -> Column:
        """Return a predicate for rows in slice `slice_id` or later, suitable for pushdown."""
        if not 0 < slice_id < len(self):
            return F.lit(slice_id <= 0)
        return self._reaches(constant_array([self.cuts[slice_id - 1]], self.key)[0])

    def _as_sort_key(self, boundary: str) -> str:
        """Add the `sort_key` null flags to a JSON boundary without reserializing its values."""
        values = json.loads(boundary)
        flags = json.dumps(
            {f"_no_{name}": values.get(name) is None for name in self.key.names}
        )
        return f"{flags[:-1]},{boundary[1:]}" if values else flags

    def _reaches(self, boundary: Column) -> Column:
        """Check whether the row's key sorts at or after `boundary`, comparing column by column."""
        at_or_after = boundary.isNotNull()
        for name in reversed(self.key.names):
            value, bound = F.col(name), boundary[name]
            is_after = bound.isNotNull() & (value.isNull() | (value > bound))
            at_or_after = is_after | (value.eqNullSafe(bound) & at_or_after)
        return at_or_after


def has_skewed_key(
    df: DataFrame, keys: Sequence[str], n_rows: int, pool: SamplePool | None = None
) -> bool:
    """Estimate from a sample of `df` or `pool` whether any key has more rows than fit a slice."""
    n_slices = _slice_count(df.sparkSession, n_rows)
    if n_slices < 2:
        return False
    pool = pool or SamplePool(df, n_rows)
    sample_size = min(pool.n_rows, _SAMPLE_ROWS_PER_SLICE * n_slices)
    key_counts = (
        pool.rows.select(*keys)
        .sample(sample_size / pool.n_rows, seed=0)
        .groupBy(*keys)
        .count()
    )
    return not key_counts.filter(F.col("count") > sample_size / n_slices).isEmpty()


def _slice_count(
    spark: SparkSession, n_rows: int, slice_rows: int = _TARGET_SLICE_ROWS
) -> int:
    min_slices = min(
        _SLICES_PER_TASK * parallelism(spark), n_rows // MIN_SLICE_ROWS.of(spark)
    )
    return min(_MAX_SLICES, max(min_slices, math.ceil(n_rows / slice_rows)))
