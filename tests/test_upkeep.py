"""Tests for incremental tables with duplicate, out-of-order and interrupted deliveries."""

from datetime import UTC, date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from shelfcast.definitions import load_sql_definition
from shelfcast.plans.upkeep.merges import (
    CurrentSales,
    MonthlyTotals,
    merge_delivery,
    refresh_monthly_totals,
    upsert_sale_corrections,
)
from shelfcast.runtime import RETAINED_VERSIONS, create_local_df
from shelfcast.schemas import SHOP_SALES
from shelfcast.sources import folders
from shelfcast.sources.incremental import Delivery, IncrementalTable
from shelfcast.sources.stages import MismatchedStageError
from tests.comparing import assert_same_rows, collect_sorted_rows, run_duckdb_sql
from tests.counting import counted_work
from tests.made_up import make_sale, write_tables

MARCH, APRIL = date(2019, 3, 5), date(2019, 4, 5)


@pytest.fixture
def sales(spark):
    return lambda *rows: create_local_df(
        spark, (row.values() for row in rows), SHOP_SALES.toDDL()
    )


def stop(*_):
    raise ConnectionError("stopped for the test")


def test_late_arriving_row_rewrites_only_its_month_partition(spark, sales, tmp_path):
    totals = MonthlyTotals(spark, str(tmp_path))
    totals.add("first", sales(make_sale(1, MARCH), make_sale(2, APRIL)))
    march_dir, april_dir = totals.table.live_folders()

    totals.add(
        "late",
        sales(make_sale(3, MARCH, item_cnt_day=4.0), make_sale(4, APRIL, shop_id=None)),
    )
    assert collect_sorted_rows(totals.table.read()) == [
        (1, 1, 14, 5.0, 2),
        (1, 1, 15, 1.0, 1),
    ]
    assert april_dir in totals.table.live_folders()
    assert march_dir not in totals.table.live_folders()


def test_failure_before_commit_does_not_lose_or_duplicate_rows(
    spark, sales, tmp_path, monkeypatch
):
    totals = MonthlyTotals(spark, str(tmp_path))
    totals.add("first", sales(make_sale(1, MARCH)))
    second_df = sales(make_sale(2, MARCH), make_sale(3, APRIL))
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(folders, "publish_json", stop)
        totals.add("second", second_df)
    assert collect_sorted_rows(totals.table.read()) == [(1, 1, 14, 1.0, 1)]

    for _ in range(2):
        MonthlyTotals(spark, str(tmp_path)).add("second", second_df)
        assert collect_sorted_rows(totals.table.read()) == [
            (1, 1, 14, 2.0, 2),
            (1, 1, 15, 1.0, 1),
        ]


@pytest.mark.parametrize("order", [["old", "new"], ["new", "old", "new"]])
def test_upsert_keeps_latest_loaded_row_regardless_of_delivery_order(
    spark, sales, tmp_path, order
):
    later_loaded_at = datetime(2019, 9, 1, tzinfo=UTC)
    deliveries = {
        "old": sales(
            make_sale(9, MARCH), make_sale(5, APRIL), make_sale(7, item_id=None)
        ),
        "new": sales(
            make_sale(1, MARCH, item_price=None, loaded_at=later_loaded_at),
            make_sale(6, APRIL),
        ),
    }
    current_sales = CurrentSales(spark, str(tmp_path))
    for name in order:
        current_sales.upsert(name, deliveries[name])
    assert collect_sorted_rows(
        current_sales.table.read().select("row_id", "item_price")
    ) == [(1, None), (6, 100.0)]
    assert collect_sorted_rows(current_sales.quarantine.read().select("row_id")) == [
        (7,)
    ]


def test_each_named_delivery_is_added_to_totals_once(spark, tmp_path):
    data_dir = write_tables(tmp_path / "in", shop_sales=[make_sale(1, MARCH)])
    for name in ("monday", "monday", "tuesday"):
        totals_df = merge_delivery(spark, data_dir, name, str(tmp_path / "out"))
    assert collect_sorted_rows(totals_df) == [(1, 1, 14, 2.0, 2)]


def test_merge_cannot_overwrite_unread_partition(spark, tmp_path):
    df = spark.range(2)
    table = IncrementalTable(spark, str(tmp_path), df.schema, partition=F.col("id"))
    table.append(Delivery("first"), df)
    with pytest.raises(ValueError, match="did not read"):
        table.merge(Delivery("second"), df.limit(1), lambda *_: spark.range(1, 2))
    assert collect_sorted_rows(table.read()) == [(0,), (1,)]


def test_compaction_preserves_rows_and_delivery_history(spark, tmp_path):
    writer, reader = (
        IncrementalTable(
            spark, str(tmp_path), spark.range(0).schema, partition=F.col("id") % 2
        )
        for _ in range(2)
    )
    assert reader.read().isEmpty()
    for batch_id, (start, stop) in enumerate([(0, 2), (2, 3), (4, 5)]):
        writer.append(Delivery("stream", batch_id), spark.range(start, stop))
    unchanged_dir = writer.live_folders()[-1]
    writer.compact()
    writer.append(Delivery("stream", 1), spark.range(2, 3))
    assert collect_sorted_rows(reader.read()) == [(0,), (1,), (2,), (4,)]
    assert reader.live_folders()[1:] == [unchanged_dir]


def test_publish_json_does_not_overwrite_existing_file(spark, tmp_path):
    path = str(tmp_path / "version.json")
    folders.publish_json(spark, path, {"имя": 1})
    with pytest.raises(FileExistsError):
        folders.publish_json(spark, path, {"имя": 2})
    assert folders.read_json(spark, path) == {"имя": 1}


def daily_sales(n_days):
    """Build resent, late-arriving and null-key rows, loaded daily from 1 December 2019."""
    return [
        make_sale(
            row_id,
            date(2019, 11, 1 + row_id % 20),
            item_id=row_id % 9 or None,
            item_cnt_day=float(row_id),
            loaded_at=datetime(2019, 12, 1, tzinfo=UTC) + timedelta(days=row_id // 3),
        )
        for row_id in range(3 * n_days)
    ]


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (refresh_monthly_totals, "monthly_totals"),
        (upsert_sale_corrections, "current_sales"),
    ],
)
def test_rerun_matches_full_recompute_or_rejects_changed_history(
    spark, tmp_path, job, statement
):
    runs = [
        (70, ["2020-01-01"]),
        (100, ["2020-01-01"]),
        (100, ["2020-01-01", "2020-03-01"]),
    ]
    for n_days, cutoffs in [*runs, (120, ["2019-12-15", "2020-03-20"])]:
        data_dir = write_tables(tmp_path / "in", shop_sales=daily_sales(n_days))
        actual_df = job(spark, data_dir, str(tmp_path), cutoffs)
        assert_same_rows(
            actual_df, run_duckdb_sql(load_sql_definition(statement), data_dir)
        )
    if job is upsert_sale_corrections:
        assert CurrentSales(spark, str(tmp_path)).quarantine.read().count() == 360 // 9

    write_tables(tmp_path / "in", shop_sales=[*daily_sales(120), make_sale(999, MARCH)])
    with pytest.raises(MismatchedStageError, match="changed"):
        job(spark, data_dir, str(tmp_path))


def test_single_scan_prepares_corrections_and_quarantine(spark, tmp_path):
    data_dir = write_tables(tmp_path / "in", shop_sales=daily_sales(100))
    with counted_work(spark) as first_run:
        upsert_sale_corrections(spark, data_dir, str(tmp_path))
    with counted_work(spark) as second_run:
        upsert_sale_corrections(spark, data_dir, str(tmp_path))
    # The first run adds three scans to the shared one: two for deliveries and one for the quarantine.
    assert (first_run["rows_read"] // 300, second_run["rows_read"]) == (4, 300)


def test_corrections_with_duplicates_and_null_keys_rewrite_only_affected_partitions(
    spark, tmp_path
):
    later_loaded_at = datetime(2020, 2, 1, tzinfo=UTC)
    initial_sales = [
        make_sale(1, MARCH),
        make_sale(2, APRIL),
        make_sale(2, APRIL),
        *[make_sale(3, sale_date=None)] * 2,
    ]
    corrections = [
        make_sale(4, MARCH, item_price=None, loaded_at=later_loaded_at),
        make_sale(5, APRIL, shop_id=None, loaded_at=later_loaded_at),
    ]
    current_sales = CurrentSales(spark, str(tmp_path))
    live_dirs_per_run = []
    for sales in ([], initial_sales, [*initial_sales, *corrections]):
        data_dir = write_tables(tmp_path / "in", shop_sales=sales)
        actual_df = upsert_sale_corrections(spark, data_dir, str(tmp_path))
        assert_same_rows(
            actual_df, run_duckdb_sql(load_sql_definition("current_sales"), data_dir)
        )
        live_dirs_per_run.append(current_sales.table.live_folders())
    _, (march_dir, april_dir), final_dirs = live_dirs_per_run
    assert april_dir in final_dirs and march_dir not in final_dirs
    assert collect_sorted_rows(current_sales.quarantine.read().select("row_id")) == [
        (3,),
        (3,),
        (5,),
    ]

    write_tables(
        tmp_path / "in",
        shop_sales=[*initial_sales, *corrections, make_sale(6, item_id=None)],
    )
    with pytest.raises(MismatchedStageError, match="quarantine has merged"):
        upsert_sale_corrections(spark, data_dir, str(tmp_path))


def test_refresh_rejects_table_with_named_deliveries(spark, tmp_path):
    data_dir = write_tables(tmp_path / "in", shop_sales=[make_sale(1, MARCH)])
    merge_delivery(spark, data_dir, "monday", str(tmp_path))
    with pytest.raises(MismatchedStageError, match="monday"):
        refresh_monthly_totals(spark, data_dir, str(tmp_path))


def test_writer_deletes_only_its_own_superseded_directories(
    spark, sales, tmp_path, configure
):
    configure(RETAINED_VERSIONS.key, "1")
    earlier_writer, current_writer = (
        MonthlyTotals(spark, str(tmp_path)) for _ in range(2)
    )
    earlier_writer.add("earlier run", sales(make_sale(0, MARCH)))
    initial_snapshot = earlier_writer.table.read()
    for row_id in range(1, 5):
        previous_snapshot = current_writer.table.read()
        current_writer.add(str(row_id), sales(make_sale(row_id, MARCH)))
    assert len(list((tmp_path / "monthly_totals" / "data").iterdir())) == 3
    assert [
        snapshot.first().n_rows
        for snapshot in (
            initial_snapshot,
            previous_snapshot,
            current_writer.table.read(),
        )
    ] == [1, 4, 5]
