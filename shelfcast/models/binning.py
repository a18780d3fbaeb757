"""Compute candidate split thresholds for each predictor.

The thresholds match MLlib's, so a model does not change when its data gets too large for MLlib.
"""

import json
import math
from collections.abc import Iterator, Sequence
from contextlib import ExitStack, contextmanager
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.models.settings import TreeSettings
from shelfcast.operators import row_blocks
from shelfcast.runtime import batching_by_rows

cloudpickle.register_pickle_by_value(row_blocks)

_MIN_SAMPLE_ROWS = 10_000
_REPARTITIONED_ROWS = 2_000_000


class Subset(NamedTuple):
    """A filter condition, its row count, and the number of partitions an MLlib fit would use."""

    condition: Column
    n_rows: int
    n_tasks: int


def compute_split_thresholds(
    df: DataFrame,
    predictors: Sequence[Column],
    partitioned_ids: DataFrame,
    n_rows: int,
    settings: TreeSettings,
) -> list[np.ndarray]:
    """Return ascending thresholds that divide each predictor into roughly equal-frequency bins.

    The thresholds are quantiles of a seeded sample, whose rows are drawn from `partitioned_ids`.
    """
    fraction = _sample_fraction(n_rows, settings)
    with ExitStack() as stack:
        if fraction < 1:
            join_key = F.xxhash64(*partitioned_ids.columns)
            keys = partitioned_ids.select(join_key.alias("_key"))
            sampled_keys = stack.enter_context(
                _mllib_sample(keys, fraction, settings.seed)
            )
            df = df.join(
                F.broadcast(sampled_keys), join_key == sampled_keys["_key"], "left_semi"
            )
        sample = df.select(*predictors).toArrow()
    return _thresholds_from_sample(sample, n_rows, settings)


def composite_sort_key(
    id_cols: Sequence[str], id_ranges: Sequence[Sequence[object]]
) -> Column | None:
    """Pack the ID columns into one nulls-first bigint sort key, given each column's (min, max).

    Return None unless all IDs are integers whose combined ranges fit in 63 bits.
    """
    if not all(type(bound) is int for id_range in id_ranges for bound in id_range):
        return None
    if math.prod(high - low + 2 for low, high in id_ranges) >= 2**63:
        return None
    sort_key = F.lit(0).cast("bigint")
    for name, (low, high) in zip(id_cols, id_ranges, strict=True):
        digit = F.coalesce(F.col(name).cast("bigint") - low + 1, F.lit(0))
        sort_key = sort_key * (high - low + 2) + digit
    return sort_key


def compute_subset_thresholds(
    df: DataFrame,
    predictors: Sequence[Column],
    id_cols: Sequence[str],
    sort_key: Column,
    subsets: Sequence[Subset],
    settings: TreeSettings,
) -> list[list[np.ndarray]]:
    """Like `compute_split_thresholds`, but for every subset, in two passes overall.

    `sort_key` is the `composite_sort_key` of `id_cols`.
    """
    conditions = [
        subset.condition.alias(f"_in_{i}") for i, subset in enumerate(subsets)
    ]
    keys_df = df.select(
        sort_key.alias("number"), F.hash(*id_cols).alias("hash"), *conditions
    )
    sampled_keys = _sample_sort_keys(keys_df, subsets, settings)
    sampled_keys_df = df.sparkSession.createDataFrame(
        pa.table({"_number": np.concatenate(sampled_keys)})
    )
    sampled_df = df.join(
        F.broadcast(sampled_keys_df),
        sort_key == sampled_keys_df["_number"],
        "left_semi",
    )
    sample = sampled_df.select(
        *predictors, sort_key.alias("_number"), *conditions
    ).toArrow()
    thresholds = []
    for i, subset in enumerate(subsets):
        subset_sample = sample.filter(np.isin(sample["_number"], sampled_keys[i]))
        subset_sample = subset_sample.filter(subset_sample[f"_in_{i}"]).select(
            range(len(predictors))
        )
        thresholds.append(
            _thresholds_from_sample(subset_sample, subset.n_rows, settings)
        )
    return thresholds


def _sample_sort_keys(
    keys_df: DataFrame,
    subsets: Sequence[Subset],
    settings: TreeSettings,
    max_rows: int = 0,
) -> list[np.ndarray]:
    """Return the sort keys of the rows that MLlib would sample from each subset.

    A seed selects the same positions in a sorted partition regardless of its contents, so only the
    keys are partitioned and sorted, as arrays. Sampling is retried if a partition is larger than
    expected.
    """
    spark = keys_df.sparkSession
    max_rows = max(
        max_rows, *(2 * math.ceil(subset.n_rows / subset.n_tasks) for subset in subsets)
    )
    positions = [
        pos
        for subset in subsets
        for pos in _sample_positions(spark, subset, max_rows, settings)
    ]
    n_tasks = [subset.n_tasks for subset in subsets]
    partition_offsets = list(accumulate(n_tasks, initial=0))

    def partition_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in row_blocks.rebatch(batches, _REPARTITIONED_ROWS):
            for offset, n_partitions, in_subset in zip(
                partition_offsets, n_tasks, batch.columns[2:]
            ):
                if len(subset_batch := batch.filter(in_subset)):
                    partition_ids = (
                        offset + subset_batch["hash"].to_numpy() % n_partitions
                    )
                    yield from row_blocks.pack_blocks(
                        subset_batch.select(["number"]), partition_ids
                    )

    def sample_partition(
        group_key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        partition_id = group_key[0].as_py()
        keys = row_blocks.unpack_blocks(batches, ["number"])["number"].to_numpy()
        sampled_keys = keys[
            positions[partition_id][positions[partition_id] < len(keys)]
        ]
        yield pa.record_batch(
            {"part": [partition_id], "size": [len(keys)], "drawn": [sampled_keys]}
        )

    partitions = keys_df.mapInArrow(partition_keys, row_blocks.BLOCK_SCHEMA).groupBy(
        "part"
    )
    with batching_by_rows(spark):
        samples_rdd = partitions.applyInArrow(
            sample_partition, "part long, size long, drawn array<long>"
        ).rdd
    try:
        samples = samples_rdd.collect()
    finally:
        samples_rdd.cleanShuffleDependencies()
    if (actual_max_rows := max(row.size for row in samples)) > max_rows:
        return _sample_sort_keys(keys_df, subsets, settings, actual_max_rows)
    return [
        np.array(
            [key for row in samples if start <= row.part < end for key in row.drawn],
            np.int64,
        )
        for start, end in zip(partition_offsets, partition_offsets[1:])
    ]


def _sample_positions(
    spark: SparkSession, subset: Subset, max_rows: int, settings: TreeSettings
) -> list[np.ndarray]:
    """Return the positions MLlib would sample from the first `max_rows` rows of each partition."""
    positions = (
        spark._jsc.sc()
        .range(0, subset.n_tasks * max_rows, 1, subset.n_tasks)
        .toJavaRDD()
    )
    sampled_rdd = positions.sample(
        False,
        _sample_fraction(subset.n_rows, settings),
        _derive_seed(spark, settings.seed),
    )
    partition_ids, positions = np.divmod(
        np.array(json.loads(sampled_rdd.collect().toString()), np.int64), max_rows
    )
    return np.split(positions, np.searchsorted(partition_ids, range(1, subset.n_tasks)))


def _sample_fraction(n_rows: int, settings: TreeSettings) -> float:
    return min(max(min(settings.max_bins, n_rows) ** 2, _MIN_SAMPLE_ROWS) / n_rows, 1.0)


def _derive_seed(spark: SparkSession, seed: int) -> int:
    return spark._jvm.org.apache.spark.util.random.XORShiftRandom(seed).nextInt()


def _thresholds_from_sample(
    sample: pa.Table, n_rows: int, settings: TreeSettings
) -> list[np.ndarray]:
    n_bins = min(settings.max_bins, n_rows)
    n_expected = _sample_fraction(n_rows, settings) * n_rows
    return [
        _quantile_thresholds(column.to_numpy(), n_bins, n_expected)
        for column in sample.columns
    ]


@contextmanager
def _mllib_sample(df: DataFrame, fraction: float, seed: int) -> Iterator[DataFrame]:
    """Yield the sample MLlib would draw for `seed`, and clean up its shuffle files on exit.

    Only the Java API reproduces MLlib's sampling.
    """
    spark = df.sparkSession
    sampled_rdd = df._jdf.javaRDD().sample(False, fraction, _derive_seed(spark, seed))
    try:
        yield DataFrame(
            spark._jsparkSession.createDataFrame(sampled_rdd, df._jdf.schema()), spark
        )
    finally:
        sampled_rdd.rdd().cleanShuffleDependencies(False)


def _quantile_thresholds(
    sample: np.ndarray, n_bins: int, n_expected: float
) -> np.ndarray:
    """Return quantile thresholds at midpoints between distinct values.

    The nonzero values are padded with zeros up to `n_expected` rows.
    """
    values, counts = np.unique(sample[sample != 0], return_counts=True)
    if (n_zeros := n_expected - counts.sum()) > 1e-6:
        index = np.searchsorted(values, 0)
        values = np.insert(values, index, 0)
        counts = np.insert(1.0 * counts, index, n_zeros)
    midpoints = (values[:-1] + values[1:]) / 2
    if len(midpoints) < n_bins:
        return midpoints
    stride = n_expected / n_bins
    cum_counts = counts.cumsum().tolist()
    selected = []
    target = stride
    for index in range(len(midpoints)):
        if abs(cum_counts[index] - target) < abs(cum_counts[index + 1] - target):
            selected.append(index)
            target += stride
    return midpoints[selected]
