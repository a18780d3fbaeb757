"""Streaming ingestion of XLSX workbooks."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.runtime import checkpoint_df, map_concurrently, run_concurrently
from shelfcast.schemas import (
    INT,
    LONG,
    SALES_FILES,
    STOCK_FILES,
    STRING,
    FileLayout,
    build_schema,
    get_column_types,
)
from shelfcast.sources.incremental import Delivery
from shelfcast.sources.workbooks import parse_workbooks
from shelfcast.streaming.job import ForeachBatchJob

_LAYOUTS = (SALES_FILES, STOCK_FILES)
_LEDGER_SCHEMA = build_schema(file_id=LONG, kind=STRING, status=STRING, n_rows=LONG)
_QUARANTINE_SCHEMA = build_schema(
    file_id=LONG, kind=STRING, file_name=STRING, problem=STRING
)


class WorkbookIntake(ForeachBatchJob):
    """Ingest workbooks into typed `sales` and `stock` tables, quarantining unreadable files.

    Every file is recorded in the `ledger`, but only after its rows have been written.
    """

    name = "workbook_intake"
    source_table = "workbook_files"
    source_id = "file_id"

    def __init__(self, spark: SparkSession, output_dir: str | None = None) -> None:
        super().__init__(spark, output_dir)
        self.tables = {
            layout.kind: self.table(
                layout.kind,
                build_schema(
                    file_id=LONG, row_no=INT, **get_column_types(layout.schema)
                ),
            )
            for layout in _LAYOUTS
        }
        self.quarantine = self.table("quarantine", _QUARANTINE_SCHEMA)
        self.ledger = self.table("ledger", _LEDGER_SCHEMA)

    def apply(self, delivery: Delivery, batch_df: DataFrame) -> None:
        parsed_dfs = map_concurrently(
            self.spark, partial(self._load, delivery, batch_df), _LAYOUTS
        )
        file_stats_df = (
            reduce(DataFrame.unionByName, parsed_dfs)
            .groupBy("file_id")
            .agg(F.count("row_no").alias("n_rows"), F.max("problem").alias("problem"))
        )
        is_known_kind = F.col("kind").isin(*self.tables)
        is_unreadable = F.isnotnull("problem")
        files_df = checkpoint_df(
            batch_df.drop("content")
            .join(file_stats_df, "file_id", "left")
            .fillna({"n_rows": 0})
            .withColumn(
                "problem",
                F.when(is_known_kind, F.col("problem")).otherwise("unknown kind"),
            )
            .withColumn(
                "status", F.when(is_unreadable, "unreadable").otherwise("loaded")
            )
        )
        run_concurrently(
            self.spark,
            lambda: self.quarantine.append(delivery, files_df.filter(is_unreadable)),
            lambda: self.ledger.append(delivery, files_df),
        )

    def _load(
        self, delivery: Delivery, batch_df: DataFrame, layout: FileLayout
    ) -> DataFrame:
        parsed_df = checkpoint_df(parse_workbooks(batch_df, layout))
        self.tables[layout.kind].append(delivery, parsed_df.filter(F.isnull("problem")))
        return parsed_df.select("file_id", "row_no", "problem")

    def result(self) -> DataFrame:
        return self.ledger.read()


def stream_workbook_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the source workbooks into sales and stock tables, and return the ingestion ledger."""
    return WorkbookIntake(spark, output_dir).replay(data_dir)
