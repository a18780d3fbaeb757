"""Base classes for streaming jobs: file source setup, checkpointing and backfills."""

import math
from abc import ABC, abstractmethod
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from shelfcast.runtime import ensure_parallelism, resolve_output_dir
from shelfcast.schemas import INPUT_TABLES
from shelfcast.sources import folders
from shelfcast.sources.incremental import Delivery, IncrementalTable
from shelfcast.sources.stages import is_committed, write_stage
from shelfcast.sources.tables import read_table, table_path
from shelfcast.streaming.state import UpsertTable

_MAX_BYTES_PER_BATCH = 256 * 2**30


class StreamJob(ABC):
    """Base class for jobs that stream Parquet files from a landing directory into tables.

    The tables and the checkpoint are both stored in `<output_dir>/<name>`. A job restarted with
    the same directory resumes from that checkpoint.
    """

    name: str
    # Name of the input table to stream.
    source_table: str = "shop_sales"
    # Unique integer ID column that increases in arrival order.
    source_id: str = "row_id"

    def __init__(self, spark: SparkSession, output_dir: str | None = None) -> None:
        self.spark = spark
        self.folder = folders.join(resolve_output_dir(spark, output_dir), self.name)
        self._tables: list[IncrementalTable] = []

    @abstractmethod
    def sink(self, stream_df: DataFrame) -> DataStreamWriter:
        """Build the writer that processes the input stream."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output written so far."""

    def relevant(self, df: DataFrame) -> DataFrame:
        """Filter the source to the rows this job needs."""
        return df

    def start(
        self,
        landing_dir: str,
        every: str | None = None,
        batch_bytes: int = _MAX_BYTES_PER_BATCH,
    ) -> StreamingQuery:
        """Start the query with trigger interval `every` (e.g. '1 minute'), or `availableNow`."""
        stream_df = (
            self.spark.readStream.schema(INPUT_TABLES[self.source_table])
            .options(recursiveFileLookup=True, maxBytesPerTrigger=batch_bytes)
            # By default, Spark ignores files more than a week older than the latest one seen.
            .option("maxFileAge", "36500d")
            .parquet(landing_dir)
        )
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = self.sink(stream_df).option(
            "checkpointLocation", self.path("checkpoint")
        )
        return writer.trigger(**trigger).start()

    def catch_up(self, landing_dir: str) -> None:
        """Process the files that have landed since the last run."""
        self.start(landing_dir).awaitTermination()

    def replay(self, data_dir: str, n_batches: int = 3) -> DataFrame:
        """Replay the source table in `data_dir` through the job and return the result.

        A multi-file table whose files contain all declared columns is streamed in place, and later
        runs pick up new files. `backfill` first copies any other table to a landing directory.
        """
        path = table_path(data_dir, self.source_table)
        marker_path = self.path("_source.json")
        history_df = read_table(self.spark, data_dir, self.source_table)
        input_files = history_df.inputFiles()
        if folders.exists(self.spark, marker_path):
            if folders.read_json(self.spark, marker_path) not in input_files:
                raise FileExistsError(
                    f"{self.folder} holds the replay of another table"
                )
        elif (
            len(input_files) > 1
            and self._is_unused()
            and self._has_declared_columns(path)
        ):
            folders.publish_json(self.spark, marker_path, min(input_files))
        else:
            return self.backfill(self.relevant(history_df), n_batches)
        bytes_per_batch = math.ceil(folders.total_size(self.spark, path) / n_batches)
        self.start(
            path, batch_bytes=min(bytes_per_batch, _MAX_BYTES_PER_BATCH)
        ).awaitTermination()
        return self.result()

    def backfill(self, history_df: DataFrame, n_deliveries: int = 3) -> DataFrame:
        """Run historical data through the job in consecutive ID ranges and return the result.

        The stream stops after each range and resumes from its checkpoint for the next, so an
        interrupted backfill can safely be rerun on the same table.
        """
        id_col = F.col(self.source_id)
        landing_dir = self.path("landing")
        [(first, last)] = history_df.agg(F.min(id_col), F.max(id_col)).collect()
        id_ranges = {} if first is None else _split_id_range(first, last, n_deliveries)
        if not set(folders.list_names(self.spark, landing_dir)) <= set(id_ranges):
            raise FileExistsError(f"{landing_dir} holds the backfill of another table")
        for name, ids in id_ranges.items():
            path = folders.join(landing_dir, name)
            if not is_committed(self.spark, path):
                write_stage(
                    ensure_parallelism(history_df.filter(id_col.between(*ids)), id_col),
                    path,
                )
            self.catch_up(landing_dir)
        return self.result()

    def compact(self) -> None:
        """Compact the small files appended by micro-batches. The stream must be stopped."""
        for table in self._tables:
            table.compact()

    def path(self, name: str) -> str:
        return folders.join(self.folder, name)

    def table(
        self, name: str, schema: StructType, partition: Column | None = None
    ) -> IncrementalTable:
        """Register and return an incremental table owned by this job."""
        self._tables.append(
            IncrementalTable(self.spark, self.path(name), schema, partition)
        )
        return self._tables[-1]

    def keyed_table(self, name: str, schema: StructType, key: str) -> UpsertTable:
        """Register and return an upsert table with one current row per `key`."""
        return UpsertTable(self.table(name, UpsertTable.stored_schema(schema)), key)

    def _is_unused(self) -> bool:
        return not folders.exists(self.spark, self.path("checkpoint"))

    def _has_declared_columns(self, path: str) -> bool:
        file_schema = (
            self.spark.read.option("recursiveFileLookup", True).parquet(path).schema
        )
        return set(INPUT_TABLES[self.source_table]) <= set(file_schema)


class ForeachBatchJob(StreamJob):
    """A job that writes each micro-batch to `IncrementalTable`s, which make retries idempotent."""

    def sink(self, stream_df: DataFrame) -> DataStreamWriter:
        return stream_df.writeStream.foreachBatch(
            lambda batch_df, batch_id: self.apply(
                Delivery(self.name, batch_id), batch_df
            )
        )

    @abstractmethod
    def apply(self, delivery: Delivery, batch_df: DataFrame) -> None:
        """Apply one micro-batch to the job's tables."""


def _split_id_range(first: int, last: int, n_ranges: int) -> dict[str, tuple[int, int]]:
    """Split [first, last] into inclusive ID ranges of similar size, keyed by directory name."""
    bounds = sorted(
        {first + (last - first + 1) * i // n_ranges for i in range(n_ranges + 1)}
    )
    return {
        f"ids_{start}_{stop - 1}": (start, stop - 1) for start, stop in pairwise(bounds)
    }
