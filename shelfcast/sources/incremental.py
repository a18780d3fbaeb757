"""A versioned Parquet table that applies each delivery atomically and exactly once."""

import uuid
from collections.abc import Callable, Collection, Sequence
from dataclasses import asdict, dataclass, field
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfcast.functions.numeric import total
from shelfcast.runtime import RETAINED_VERSIONS, create_local_df
from shelfcast.sources import folders

_PART, _COMPACTION = "part", "compaction"
_MOST_APPENDS = 16


class Delivery(NamedTuple):
    """Identifies a batch by name, plus a sequence number for ordered series such as streams.

    `note` is optional JSON metadata. The table stores the latest note for each name.
    """

    name: str
    number: int = 0
    note: Any = None


@dataclass(frozen=True)
class _Version:
    number: int = 0
    # The last applied sequence number for each delivery name.
    applied: dict[str, int] = field(default_factory=dict)
    # For each partition, the directories under data/ that hold its current rows.
    partitions: dict[str, list[str]] = field(default_factory=dict)
    notes: dict[str, Any] = field(default_factory=dict)

    def has(self, delivery: Delivery) -> bool:
        return (
            delivery.name in self.applied
            and self.applied[delivery.name] >= delivery.number
        )


class IncrementalTable:
    """A table partitioned by an integer expression, such as the month or a hash bucket.

    A delivery writes only the affected partitions to a new directory, then commits a small
    version manifest listing the current directories. Readers see the previous version until the
    manifest exists, so a failure at any point neither loses nor duplicates rows. Only one writer
    is supported at a time. A writer deletes only directories it wrote itself, once no retained
    version references them.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partition: Column | None = None,
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = schema
        self.partition = partition
        self._known: _Version | None = None
        # Directories written by this instance, mapped to the last version that referenced each.
        self._own_folders: dict[str, int] = {}

    def deliveries(self) -> dict[str, Delivery]:
        """Return the last applied delivery for each name."""
        version = self._latest()
        return {
            name: Delivery(name, number, version.notes.get(name))
            for name, number in version.applied.items()
            if name != _COMPACTION
        }

    def read(self) -> DataFrame:
        """Read a snapshot of the current version. Later deliveries do not affect the result."""
        version = self._latest()
        return self._read(version, version.partitions)

    def read_near(self, rows: DataFrame) -> DataFrame:
        """Read only the existing partitions that `rows` map to."""
        version = self._latest()
        return self._read(version, self._touched(version, rows))

    def append(self, delivery: Delivery, rows: DataFrame) -> None:
        """Append a delivery's rows. No-op if the delivery was already applied."""
        version = self._latest()
        if version.has(delivery):
            return
        data_dir, written_partitions = self._write(rows)
        updated = {
            name: [*version.partitions.get(name, []), data_dir]
            for name in written_partitions
        }
        self._publish(version, delivery, version.partitions | updated)

    def merge(
        self,
        delivery: Delivery,
        rows: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        partition_numbers: Collection[int] | None = None,
    ) -> None:
        """Overwrite the partitions affected by `rows` with `merge_fn(existing_df, rows)`.

        No-op if the delivery was already applied. `rows` is evaluated twice unless
        `partition_numbers` is given, which must include the `partition_number` of every row.
        """
        version = self._latest()
        if version.has(delivery):
            return
        affected = self._touched(version, rows, partition_numbers)
        self._replace(
            version, delivery, affected, merge_fn(self._read(version, affected), rows)
        )

    def add_up(
        self, delivery: Delivery, increments_df: DataFrame, keys: Sequence[str]
    ) -> None:
        """Merge a delivery into the existing rows by summing all non-key columns per key."""
        sum_exprs = [
            total(name).alias(name) for name in self.schema.names if name not in keys
        ]

        def sum_by_key(existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
            return (
                existing_df.unionByName(incoming_df.select(*existing_df.columns))
                .groupBy(*keys)
                .agg(*sum_exprs)
            )

        self.merge(delivery, increments_df, sum_by_key)

    def compact(self) -> None:
        """Compact each partition that appends have fragmented across multiple directories."""
        version = self._latest()
        fragmented = {
            name for name, data_dirs in version.partitions.items() if len(data_dirs) > 1
        }
        if fragmented:
            delivery = Delivery(_COMPACTION, version.number)
            self._replace(
                version, delivery, fragmented, self._read(version, fragmented)
            )

    def fold_appends(self, compact_fn: Callable[[DataFrame], DataFrame]) -> None:
        """Compact an unpartitioned table's latest appends with `compact_fn` if there are too many.

        An older directory is included only once the newer ones together reach its size, so the
        number of rewrites per row is logarithmic in the table size.
        """
        version = self._latest()
        for name, data_dirs in version.partitions.items():
            if len(data_dirs) > _MOST_APPENDS:
                sizes = [
                    folders.total_size(self.spark, path)
                    for path in self._folders(version, [name])
                ]
                candidate_starts = (
                    i for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :])
                )
                start = next(candidate_starts, len(data_dirs) - 2)
                recent_df = self._read(
                    _Version(partitions={name: data_dirs[start:]}), [name]
                )
                compacted_dir, _ = self._write(compact_fn(recent_df))
                partitions = version.partitions | {
                    name: [*data_dirs[:start], compacted_dir]
                }
                self._publish(
                    version, Delivery(_COMPACTION, version.number), partitions
                )
                return

    def live_folders(self) -> list[str]:
        """List the current version's directories. Retention may delete the rest of data/."""
        version = self._latest()
        return self._folders(version, version.partitions)

    def partition_number(self) -> Column:
        """Return an expression for each row's partition number."""
        partition_expr = (
            F.lit(0) if self.partition is None else self.partition.cast("int")
        )
        return F.coalesce(partition_expr, F.lit(-1)).alias(_PART)

    def _touched(
        self,
        version: _Version,
        rows: DataFrame,
        partition_numbers: Collection[int] | None = None,
    ) -> set[str]:
        """Return the names of the existing partitions that `rows` map to."""
        if not version.partitions:
            return set()
        if partition_numbers is None:
            partition_rows = rows.select(self.partition_number()).distinct().collect()
            partition_numbers = [number for (number,) in partition_rows]
        return {f"{_PART}={number}" for number in partition_numbers} & set(
            version.partitions
        )

    def _version_path(self, number: int) -> str:
        return folders.join(self.path, "versions", f"{number:010d}.json")

    def _latest(self) -> _Version:
        """Return the latest version, listing manifests once and then only checking for new ones."""
        if self._known is None:
            names = folders.list_names(self.spark, folders.join(self.path, "versions"))
            numbers = [
                int(name.removesuffix(".json"))
                for name in names
                if name.endswith(".json")
            ]
            self._known = _Version(max(numbers, default=1) - 1)
        while folders.exists(
            self.spark, path := self._version_path(self._known.number + 1)
        ):
            self._known = _Version(**folders.read_json(self.spark, path))
        return self._known

    def _folders(self, version: _Version, partitions: Collection[str]) -> list[str]:
        return [
            folders.join(self.path, "data", data_dir, name)
            for name in sorted(partitions)
            for data_dir in version.partitions[name]
        ]

    def _read(self, version: _Version, partitions: Collection[str]) -> DataFrame:
        paths = self._folders(version, partitions)
        if not paths:
            return create_local_df(self.spark, [], self.schema.toDDL())
        return self.spark.read.schema(self.schema).parquet(*paths)

    def _write(self, rows: DataFrame) -> tuple[str, list[str]]:
        data_dir = uuid.uuid4().hex
        path = folders.join(self.path, "data", data_dir)
        output_df = rows.select(*self.schema.names, self.partition_number())
        if self.partition is not None:
            # Rebalance to write one file per small partition and split large ones across tasks.
            output_df = output_df.hint("rebalance", _PART)
        output_df.write.partitionBy(_PART).parquet(path)
        self._own_folders[data_dir] = self._latest().number
        names = folders.list_names(self.spark, path)
        return data_dir, [name for name in names if name.startswith(f"{_PART}=")]

    def _replace(
        self,
        version: _Version,
        delivery: Delivery,
        partitions: set[str],
        rows: DataFrame,
    ) -> None:
        data_dir, written_partitions = self._write(rows)
        unchanged = {
            name: data_dirs
            for name, data_dirs in version.partitions.items()
            if name not in partitions
        }
        if not unchanged.keys().isdisjoint(written_partitions):
            raise ValueError(
                f"{delivery} moved rows into partitions that it did not read"
            )
        self._publish(
            version,
            delivery,
            unchanged | {name: [data_dir] for name in written_partitions},
        )

    def _publish(
        self, version: _Version, delivery: Delivery, partitions: dict[str, list[str]]
    ) -> None:
        applied = version.applied | {delivery.name: delivery.number}
        notes = version.notes | (
            {} if delivery.note is None else {delivery.name: delivery.note}
        )
        next_version = _Version(version.number + 1, applied, partitions, notes)
        folders.publish_json(
            self.spark, self._version_path(next_version.number), asdict(next_version)
        )
        self._retire(next_version)

    def _retire(self, version: _Version) -> None:
        live_dirs = {
            data_dir
            for data_dirs in version.partitions.values()
            for data_dir in data_dirs
        }
        min_retained_version = version.number - RETAINED_VERSIONS.of(self.spark)
        for data_dir, last_live_version in list(self._own_folders.items()):
            if data_dir in live_dirs:
                self._own_folders[data_dir] = version.number
            elif last_live_version < min_retained_version:
                folders.remove_scratch(
                    self.spark, folders.join(self.path, "data", data_dir)
                )
                del self._own_folders[data_dir]
