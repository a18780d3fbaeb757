"""Tests for streaming failure recovery and for streaming jobs with no SQL equivalent."""

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from shelfcast.definitions import load_sql_definition
from shelfcast.models.settings import TreeSettings
from shelfcast.plans.ingest.deliveries import (
    ingest_sales_workbooks,
    ingest_stock_workbooks,
)
from shelfcast.plans.training.scoring import score_sales
from shelfcast.sources import folders, incremental
from shelfcast.sources.incremental import Delivery, IncrementalTable
from shelfcast.sources.tables import read_sales, read_table
from shelfcast.streaming.deliveries import WorkbookIntake, stream_workbook_ingest
from shelfcast.streaming.live import run_stream
from shelfcast.streaming.sales import (
    stream_dedupe_sales,
    stream_enrich_sales,
    stream_score_sales,
)
from shelfcast.streaming.state import UpsertTable
from shelfcast.streaming.summaries import (
    BrandStatistics,
    DailySales,
    ItemHistory,
    stream_brand_stats,
    stream_daily_sales,
    stream_item_lag_state,
)
from tests.comparing import assert_same_rows, collect_sorted_rows, run_duckdb_sql
from tests.made_up import make_file_rows, make_sale, make_workbook, write_tables


@pytest.fixture
def interrupted(spark, tmp_path, monkeypatch):
    """Fail a job after a table commits its second batch but before Spark does, then restart it."""

    def run_with_restart(job, data_dir, table):
        original_publish = folders.publish_json

        def publish_then_fail(session, path, version):
            original_publish(session, path, version)
            if f"/{table}/versions/" in path and version["number"] == 2:
                raise ConnectionError("stopped for the test")

        with monkeypatch.context() as patch:
            patch.setattr(folders, "publish_json", publish_then_fail)
            with pytest.raises(StreamingQueryException, match="stopped for the test"):
                job(spark, data_dir, str(tmp_path / "out"))
        return job(spark, data_dir, str(tmp_path / "out"))

    return run_with_restart


@pytest.mark.parametrize(
    ("job", "table", "statement"),
    [
        (stream_daily_sales, "days", "stream_daily_sales"),
        (stream_brand_stats, "sums", "brand_stats"),
        (stream_brand_stats, "counted_items", "brand_stats"),
        (stream_item_lag_state, "items", "stream_item_lag_state"),
        (stream_enrich_sales, "sales", "stream_enrich_sales"),
        (stream_dedupe_sales, "sales", "stream_dedupe_sales"),
    ],
)
def test_batch_replay_is_idempotent(interrupted, awkward_dir, job, table, statement):
    result = interrupted(job, awkward_dir, table)
    assert_same_rows(
        result, run_duckdb_sql(load_sql_definition(statement), awkward_dir)
    )


def test_ledger_records_each_workbook_exactly_once(spark, interrupted, tmp_path):
    # Synthetic workbooks, including a truncated file and an empty file.
    sales = make_workbook({1: ["shop_id"], 2: [1], 5: [2]})
    stock = make_workbook({1: ["store"], 2: [3]})
    files = make_file_rows(
        "sales", sales, sales[:99], sales, make_workbook({1: ["shop_id"]})
    )
    files += make_file_rows("stock", b"", stock, first_id=5) + make_file_rows(
        "prices", stock, first_id=7
    )
    data_dir = write_tables(tmp_path / "in", workbook_files=files)
    assert collect_sorted_rows(
        interrupted(stream_workbook_ingest, data_dir, "sales")
    ) == [
        (1, "sales", "loaded", 2),
        (2, "sales", "unreadable", 0),
        (3, "sales", "loaded", 2),
        (4, "sales", "loaded", 0),
        (5, "stock", "unreadable", 0),
        (6, "stock", "loaded", 1),
        (7, "prices", "unreadable", 0),
    ]
    ingest_job = WorkbookIntake(spark, str(tmp_path / "out"))
    quarantined_files = collect_sorted_rows(
        ingest_job.quarantine.read().select("file_name")
    )
    assert quarantined_files == [("prices_7",), ("sales_2",), ("stock_5",)]
    assert ingest_job.tables["sales"].read().count() == 4


def test_streaming_workbook_ingest_matches_batch(spark, medium_dir):
    ingest_job = WorkbookIntake(spark)
    ledger = ingest_job.backfill(
        read_table(spark, medium_dir, "workbook_files"), n_deliveries=2
    )
    for kind, batch_ingest in {
        "sales": ingest_sales_workbooks,
        "stock": ingest_stock_workbooks,
    }.items():
        expected = batch_ingest(spark, medium_dir)
        assert_same_rows(ingest_job.tables[kind].read(), expected)
        entries = ledger.filter((F.col("kind") == kind) & (F.col("n_rows") > 0))
        assert collect_sorted_rows(entries["file_id", "n_rows"]) == collect_sorted_rows(
            expected.groupBy("file_id").count()
        )


def test_streaming_scoring_matches_batch_and_reuses_saved_model(
    spark, awkward_dir, tmp_path
):
    for depth in (3, 1):
        settings = TreeSettings(max_trees=2, max_depth=depth)
        stream_scores = stream_score_sales(
            spark, awkward_dir, str(tmp_path), settings=settings
        )
    batch_scores = score_sales(spark, awkward_dir, str(tmp_path / "sale_model"))
    assert_same_rows(
        stream_scores.drop("shop_id"), batch_scores.filter("date_block_num >= 24")
    )
    assert stream_scores.select("predicted").distinct().count() > 4


def test_landing_files_are_processed_incrementally(spark, awkward_dir, tmp_path):
    sales = pq.read_table(f"{awkward_dir}/shop_sales.parquet")
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    for name, rows in {"b": sales[700:], "c": sales[:0], "a": sales[:700]}.items():
        pq.write_table(rows, landing_dir / f"{name}.parquet")
        result = run_stream(
            spark, "item_history", str(landing_dir), str(tmp_path / "out")
        )
    assert_same_rows(
        result,
        run_duckdb_sql(load_sql_definition("stream_item_lag_state"), awkward_dir),
    )


def test_removes_duplicates_after_compaction(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    output_dir = str(tmp_path / "out")
    landing_dir.mkdir()
    for row_id, shop_id in enumerate([1, 2, 1]):
        data_dir = write_tables(
            tmp_path / str(row_id), shop_sales=[make_sale(row_id, shop_id=shop_id)]
        )
        pq.write_table(
            pq.read_table(f"{data_dir}/shop_sales.parquet"),
            landing_dir / f"{row_id}.parquet",
        )
        result = run_stream(
            spark, "unique_sales", str(landing_dir), output_dir, compact=True
        )
    assert collect_sorted_rows(result.select("shop_id")) == [(1,), (2,)]
    assert len(result.inputFiles()) == 1


def test_backfill_rejects_resume_with_different_source(spark, awkward_dir, small_dir):
    job = DailySales(spark)
    job.backfill(read_sales(spark, awkward_dir), n_deliveries=1)
    with pytest.raises(FileExistsError, match="another table"):
        job.backfill(read_sales(spark, small_dir), n_deliveries=1)


def test_empty_input_produces_no_rows(spark, empty_dir):
    assert stream_workbook_ingest(spark, empty_dir).isEmpty()
    assert stream_score_sales(spark, empty_dir).isEmpty()


def test_source_directory_is_streamed_in_place(spark, awkward_dir, small_dir, tmp_path):
    sales = pq.read_table(f"{awkward_dir}/shop_sales.parquet")
    table_dir = tmp_path / "shop_sales.parquet"
    table_dir.mkdir()
    for offsets in ([0, 300, 600], [900]):
        for offset in offsets:
            pq.write_table(
                sales[offset : offset + 300], table_dir / f"{offset}.parquet"
            )
        result = stream_daily_sales(spark, str(tmp_path), str(tmp_path))
    assert_same_rows(
        result, run_duckdb_sql(load_sql_definition("stream_daily_sales"), awkward_dir)
    )
    assert not (tmp_path / "daily_sales" / "landing").exists()
    assert (
        len(list((tmp_path / "daily_sales" / "days" / "versions").glob("*.json"))) >= 3
    )
    with pytest.raises(FileExistsError, match="another table"):
        stream_daily_sales(spark, small_dir, str(tmp_path))


@pytest.mark.parametrize(
    ("job", "table"), [(ItemHistory, "items"), (BrandStatistics, "sums")]
)
def test_small_batch_writes_only_affected_rows(spark, tmp_path, job, table):
    def make_batch(n_rows):
        id_cols = (
            F.col("id").alias(name) for name in ("row_id", "item_id", "brand_id")
        )
        default_cols = (
            F.lit(value).alias(name)
            for name, value in make_sale(0).items()
            if "_id" not in name
        )
        return spark.range(n_rows).select(*id_cols, *default_cols)

    stream = job(spark, str(tmp_path))
    stream.apply(Delivery("stream", 0), make_batch(100_000))
    stream.apply(Delivery("stream", 1), make_batch(100))
    files = (tmp_path / stream.name / table).rglob("*.parquet")
    assert sum(pq.read_metadata(file).num_rows for file in files) == 100_100
    assert stream.result().count() == 100_000


def test_small_upserts_are_compacted_without_rewriting_base_files(
    spark, tmp_path, monkeypatch
):
    def merge_counts(existing_df, updates_df):
        return (
            existing_df.unionByName(updates_df).groupBy("id").agg(F.sum("n").alias("n"))
        )

    monkeypatch.setattr(incremental, "_MOST_APPENDS", 3)
    counts_df = spark.range(50_000).withColumn("n", F.lit(1).cast("bigint"))
    table = IncrementalTable(
        spark, str(tmp_path), UpsertTable.stored_schema(counts_df.schema)
    )
    state = UpsertTable(table, "id")
    state.update(Delivery("stream", 0), counts_df, merge_counts)
    [base_dir] = table.live_folders()
    for batch_id in (1, 2, 3, 3, 4):
        state.update(
            Delivery("stream", batch_id),
            counts_df.filter(counts_df.id < batch_id),
            merge_counts,
        )
    assert collect_sorted_rows(state.read().filter("id < 5")) == [
        (0, 5),
        (1, 4),
        (2, 3),
        (3, 2),
        (4, 1),
    ]
    assert table.live_folders()[0] == base_dir and len(table.live_folders()) == 3
