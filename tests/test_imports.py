"""Tests for standalone files, interrupted ingestion and workbook audits. All files are synthetic."""

from datetime import date

import pytest
from shelfcast.plans.ingest.deliveries import ingest_folder, ingest_sales_workbooks
from shelfcast.plans.quality.workbook_audit import audit_workbook_deliveries
from shelfcast.schemas import CATALOG_FILES, REQUEST_FILES, SALE, STOCK_FILES
from tests.comparing import collect_sorted_rows
from tests.made_up import RawCell, make_file_rows, make_workbook, write_tables


def write_raw_files(base_dir):
    content_builders = {
        "sales": lambda day: make_workbook({1: ["shop_id"], 2: [day]}),
        "stock": lambda day: make_workbook({1: STOCK_FILES.headers}),
        "catalog": lambda day: ";".join(CATALOG_FILES.headers).encode(),
        "requests": lambda day: f"{';'.join(REQUEST_FILES.headers)}\n1;26;{day};7".encode(),
    }
    for kind, build_content in content_builders.items():
        (base_dir / kind).mkdir(parents=True)
        for day in (3, 1, 4, 2):
            (base_dir / kind / f"2020-01-0{day} {kind}").write_bytes(build_content(day))
    return [str(base_dir / name) for name in (*content_builders, "data")]


def test_standalone_workbook_uses_its_own_date_system(spark, tmp_path):
    (tmp_path / "old.xlsx").write_bytes(
        make_workbook({1: ["date"], 2: [41639]}, from_1904=True)
    )
    df = ingest_folder(
        spark, str(tmp_path / "old.xlsx"), "sales", str(tmp_path), workbooks=True
    )
    assert [row.sale_date for row in df.collect()] == [date(2018, 1, 1)]


def test_audit_reports_rejected_cells_and_quarantined_files(spark, tmp_path, caplog):
    sheet = {
        1: ["date", "Shop_id", "item_id", None, 7],
        2: [41639, 1, 1.5],
        4: ["2019-02-03", None, RawCell("e", "<v>#N/A</v>")],
        5: [None, "only a remark"],
    }
    files = make_file_rows(
        "sales",
        make_workbook(sheet, from_1904=True),
        b"broken",
        make_workbook({3: [1]}),
    )
    files += make_file_rows(
        "stock",
        make_workbook({1: STOCK_FILES.headers, 2: [1, 2, 3, 4, "7,5"]}),
        first_id=4,
    )
    actual = audit_workbook_deliveries(
        spark, write_tables(tmp_path, workbook_files=files), str(tmp_path)
    )
    assert collect_sorted_rows(actual) == [
        (1, "sales", 13, 2, 2, 2, 2, 1904, date(2018, 1, 1), date(2019, 2, 3)),
        (3, "sales", 15, 0, 0, 0, 0, 1900, None, None),
        (4, "stock", 0, 0, 4, 0, 1, 1900, None, None),
    ]
    rejected_cells_df, quarantine_df = (
        spark.read.parquet(str(tmp_path / "workbook_audit" / name))
        for name in ("rejected_cells", "quarantine")
    )
    assert collect_sorted_rows(rejected_cells_df) == [
        (1, 2, "item_id", "1.5"),
        (1, 4, "item_id", "#N/A"),
        (4, 2, "days with 0 balance", "7,5"),
    ]
    assert [row.file_id for row in quarantine_df.collect()] == [
        2
    ] and "1904" in caplog.text


def test_valid_cell_counts_match_ingested_non_null_counts(spark, medium_dir, empty_dir):
    audit_df = audit_workbook_deliveries(spark, medium_dir).where(
        "kind = 'sales' AND n_valid > 0"
    )
    ingested = ingest_sales_workbooks(spark, medium_dir).toPandas()
    non_null_counts = ingested.groupby("file_id")[SALE.names].count().sum(axis=1)
    assert (
        dict(audit_df.select("file_id", "n_valid").collect())
        == non_null_counts.to_dict()
    )
    assert audit_workbook_deliveries(spark, empty_dir).isEmpty()
