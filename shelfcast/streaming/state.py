"""Keyed state tables in which each micro-batch upserts only the keys it touches."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfcast.operators.quality import take_first_per_key, prefilter_by_hash
from shelfcast.runtime import checkpoint_df
from shelfcast.schemas import LONG, build_schema, get_column_types
from shelfcast.sources.incremental import Delivery, IncrementalTable


@dataclass(frozen=True)
class UpsertTable:
    """A merge-on-read table with one current row per key.

    Updates are appended with their batch number, and reads return the latest row for each key.
    Periodic compaction drops superseded rows.
    """

    table: IncrementalTable
    key: str

    @staticmethod
    def stored_schema(schema: StructType) -> StructType:
        return build_schema(**get_column_types(schema), batch_no=LONG)

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        return self._newest(self.table.read()).drop("batch_no")

    def update(
        self,
        delivery: Delivery,
        batch_df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
    ) -> None:
        """Upsert `merge_fn(current rows for the batch's keys, batch_df)`, once per delivery."""
        keys_df = checkpoint_df(batch_df.select(self.key).distinct())
        state_df = self._newest(prefilter_by_hash(self.table.read(), keys_df)).drop(
            "batch_no"
        )
        updated_df = merge_fn(state_df.join(keys_df, self.key, "left_semi"), batch_df)
        self.table.append(
            delivery,
            updated_df.withColumn("batch_no", F.lit(delivery.number).cast(LONG)),
        )
        self.table.fold_appends(self._newest)

    def _newest(self, df: DataFrame) -> DataFrame:
        return take_first_per_key(df, [self.key], [F.desc("batch_no")])
