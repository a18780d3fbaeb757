"""Spark runtime utilities: size limits, shared scratch storage and concurrent actions."""

import math
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from typing import Any, TypeVar

import pyarrow as pa
from pyspark import StorageLevel, inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfcast.sources import folders

Item = TypeVar("Item")
Result = TypeVar("Result")

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_INITIAL_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
_CACHE_COMPRESSION_KEY = "spark.sql.inMemoryColumnarStorage.compressed"
_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


@dataclass(frozen=True)
class ConfigLimit:
    """A numeric limit that the session's configuration may override."""

    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# Lookup tables above this measured size use a salted shuffle join instead of a broadcast join.
BROADCAST_BYTES = ConfigLimit("spark.shelfcast.broadcastBytes", 64 * 2**20)
# Minimum rows per slice when splitting an ordered table or a skewed key.
MIN_SLICE_ROWS = ConfigLimit("spark.shelfcast.minSliceRows", 5_000)
# Target rows per shuffle partition when sorting sales, even if the session sets fewer partitions.
SORTED_ROWS = ConfigLimit("spark.shelfcast.sortedRows", 1_000_000)
# Above this row count, sales history is computed in columnar blocks of about this many rows.
BLOCK_ROWS = ConfigLimit("spark.shelfcast.blockRows", 600_000)
# Above this many distinct values, exact quantiles are computed with a distributed ranking.
PERCENTILE_VALUES = ConfigLimit("spark.shelfcast.percentileValues", 200_000)
# Maximum number of concurrent Spark actions, such as model fits in a hyperparameter search.
CONCURRENT_ACTIONS = ConfigLimit("spark.shelfcast.concurrentActions", 6)
# Above this row count, tree models are fitted on compact blocks instead of MLlib's own cache.
MLLIB_ROWS = ConfigLimit("spark.shelfcast.mllibRows", 500_000)
# Number of versions for which an incremental table retains superseded data.
RETAINED_VERSIONS = ConfigLimit("spark.shelfcast.keptVersions", 60)


def parallelism(spark: SparkSession) -> int:
    """Return the target number of tasks for a shuffle."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def repartition_by_hash(df: DataFrame, *cols: Column | str) -> DataFrame:
    """Hash-partition across all cores for costly per-row work, never reducing partition count."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(max(n_cores, df.rdd.getNumPartitions()), *cols)


def ensure_parallelism(
    df: DataFrame, *cols: Column | str, in_order: bool = False
) -> DataFrame:
    """Repartition a scan only if it has too few input splits to keep the cluster busy.

    Uses hash partitioning, or range partitioning if `in_order` is set.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    if 2 * df.rdd.getNumPartitions() > n_cores:
        return df
    return (
        df.repartitionByRange(n_cores, *cols)
        if in_order
        else df.repartition(n_cores, *cols)
    )


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors, as configured by `spark.checkpoint.dir`.

    If none is set, only local mode falls back to a temporary directory, which is deleted on exit.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if shared_dir is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        shared_dir = folders.join(
            tempfile.gettempdir(), f"shelfcast-{uuid.uuid4().hex}"
        )
        folders.create_scratch(spark, shared_dir)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def checkpoint_df(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint an aggregate to the shared directory so it survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def resolve_output_dir(spark: SparkSession, output_dir: str | None = None) -> str:
    """Return `output_dir` if given, or a new scratch directory deleted on application exit."""
    if output_dir is not None:
        return output_dir
    scratch_dir = folders.join(get_shared_dir(spark), f"shelfcast-{uuid.uuid4().hex}")
    folders.create_scratch(spark, scratch_dir)
    return scratch_dir


def resolve_output_path(spark: SparkSession, output_dir: str | None, name: str) -> str:
    """Return the path of a job's single output under the directory from `resolve_output_dir`."""
    return folders.join(resolve_output_dir(spark, output_dir), name)


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files after each write instead of waiting for garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_KEY)
    spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        if previous_value != "true":
            spark.conf.set(_SHUFFLE_CLEANUP_KEY, previous_value)


@contextmanager
def sized_for_sorting(spark: SparkSession, n_rows: int) -> Iterator[None]:
    """Scale the initial shuffle partition count with `n_rows` to limit the sort size per task.

    AQE still coalesces small partitions. An explicitly configured initial count is preserved.
    """
    n_tasks = math.ceil(n_rows / SORTED_ROWS.of(spark))
    should_override = (
        n_tasks > parallelism(spark)
        and spark.conf.get(_INITIAL_PARTITIONS_KEY, None) is None
    )
    if should_override:
        spark.conf.set(_INITIAL_PARTITIONS_KEY, n_tasks)
    try:
        yield
    finally:
        if should_override:
            spark.conf.unset(_INITIAL_PARTITIONS_KEY)


@contextmanager
def batching_by_rows(spark: SparkSession) -> Iterator[None]:
    """Limit Arrow batches by row count only for this thread's jobs, which suits numeric data.

    With a byte limit, Spark recomputes the size of every column each time it appends a row.
    """
    sc = spark.sparkContext
    previous_value = sc.getLocalProperty(_ARROW_BATCH_BYTES_KEY)
    sc.setLocalProperty(_ARROW_BATCH_BYTES_KEY, str(2**31 - 1))
    try:
        yield
    finally:
        sc.setLocalProperty(_ARROW_BATCH_BYTES_KEY, previous_value)


@contextmanager
def on_local_disks(df: DataFrame) -> Iterator[DataFrame]:
    """Eagerly persist `df` uncompressed on the executors' disks, and unpersist it on exit.

    For a large table that is read only a few times, this is cheaper than encoding it as Parquet.
    Partitions lost with an executor are recomputed.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(_CACHE_COMPRESSION_KEY)
    try:
        conf.set(_CACHE_COMPRESSION_KEY, "false")
        try:
            df.persist(StorageLevel.DISK_ONLY).count()
        finally:
            if previous_value != "false":
                conf.set(_CACHE_COMPRESSION_KEY, previous_value)
        yield df
    finally:
        df.unpersist()


def in_scratch(df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Materialize `df` as Parquet in a scratch directory and read it back.

    Use instead of `checkpoint_df` for data as large as the sales table. Parquet is smaller than
    a checkpoint and supports column pruning. The files are deleted on application exit.
    """
    spark = df.sparkSession
    path = resolve_output_path(spark, None, "rows")
    df.write.partitionBy(*partition_by).parquet(path)
    stored_df = spark.read.schema(df.schema).parquet(path)
    return stored_df.select(*df.columns) if partition_by else stored_df


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(CONCURRENT_ACTIONS.of(spark)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        try:
            return [future.result() for future in futures]
        finally:
            pool.shutdown(cancel_futures=True)


def map_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply `action` to each item using `run_concurrently`."""
    return run_concurrently(spark, *(partial(action, item) for item in items))


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str
) -> DataFrame:
    """Create a small DataFrame from driver-side rows without starting a Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
