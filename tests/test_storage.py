"""Tests for input validation, stage tables, CSV I/O and the shared scratch directory."""

from datetime import date
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from shelfcast.plans.cleaning.clean_table import build_clean_sales
from shelfcast.plans.cleaning.trimming import outlier_chain_bounds
from shelfcast.plans.exploration.measures import first_look_report
from shelfcast.plans.features.feature_table import build_feature_table
from shelfcast.plans.quality.audits import validate_sales
from shelfcast.plans.reports.sales import sales_by_brand
from shelfcast.runtime import (
    CHECKPOINT_DIR_KEY,
    resolve_output_dir,
    run_concurrently,
    get_shared_dir,
    create_local_df,
)
from shelfcast.sources.csv_tables import read_csv, write_csv, write_submission
from shelfcast.sources.stages import (
    IncompleteStageError,
    read_stage,
    write_stage,
    write_with_quarantine,
)
from shelfcast.sources.tables import SchemaError, read_sales
from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.made_up import make_sale, write_tables


def test_missing_column_raises_schema_error(spark, tmp_path):
    path = f"{write_tables(tmp_path, shop_sales=[make_sale(1)])}/stock_gaps.parquet"
    pq.write_table(pq.read_table(path).drop_columns("itemid"), path)
    with pytest.raises(SchemaError, match="itemid"):
        build_clean_sales(spark, str(tmp_path))


def test_columns_are_resolved_by_name_and_upcast(spark, awkward_dir, tmp_path):
    sales = read_sales(spark, awkward_dir)
    modified_df = sales.select(*reversed(sales.columns)).withColumns(
        {"promo": sales.promo.cast("tinyint"), "remark": sales.row_id.cast("string")}
    )
    modified_df.write.parquet(str(tmp_path / "shop_sales.parquet"))
    assert_same_rows(read_sales(spark, str(tmp_path)), sales)


@pytest.mark.parametrize("write", [write_stage, write_csv])
def test_write_overwrites_tables_but_not_unrelated_files(spark, tmp_path, write):
    write(spark.range(50), str(tmp_path / "table"))
    assert collect_sorted_rows(write(spark.range(2), str(tmp_path / "table"))) == [
        (0,),
        (1,),
    ]

    (tmp_path / "notes.txt").write_text("keep me")
    for path in (tmp_path, tmp_path / "notes.txt"):
        with pytest.raises(FileExistsError):
            write(spark.range(2), str(path))
    assert (tmp_path / "notes.txt").read_text() == "keep me"


def test_stale_quarantine_is_cleared_under_dynamic_overwrite(
    spark, configure, tmp_path
):
    configure("spark.sql.sources.partitionOverwriteMode", "dynamic")
    df = spark.range(4)
    write_with_quarantine(df, df.id < 2, str(tmp_path))
    assert write_with_quarantine(df, df.id < 0, str(tmp_path)).quarantined.isEmpty()


def test_rejects_stage_without_success_marker(spark, tmp_path):
    df, path = spark.range(5), str(tmp_path / "stage")
    df.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    ).parquet(path)
    with pytest.raises(IncompleteStageError):
        read_stage(spark, path, df.schema)


def test_csv_round_trip_is_lossless(spark, tmp_path):
    rows = [
        (2**63 - 1, 0.1 + 0.2, date(1500, 3, 1), ' a,"b"\nc '),
        (-(2**63), 5e-324, date(9999, 12, 31), "back\\slash"),
        (0, 1.7976931348623157e308, None, "Духи"),
        (None, None, None, None),
    ]
    df = create_local_df(spark, rows, "id bigint, x double, day date, name string")
    assert collect_sorted_rows(
        write_csv(df, str(tmp_path / "table"))
    ) == collect_sorted_rows(df)


def test_csv_infers_schema_with_custom_separator_and_encoding(spark, tmp_path):
    path = tmp_path / "items.csv"
    path.write_bytes("item_id;цена;категория\n1;2.5;Духи\n".encode("windows-1251"))
    df = read_csv(spark, str(path), separator=";", encoding="windows-1251")
    assert df.dtypes == [
        ("item_id", "int"),
        ("цена", "double"),
        ("категория", "string"),
    ]
    assert collect_sorted_rows(df) == [(1, 2.5, "Духи")]


def test_writes_submission_as_single_file(spark, tmp_path):
    forecasts = spark.range(3).selectExpr(
        "id AS request_id", "id / 2 AS item_cnt_month", "id"
    )
    write_submission(
        forecasts.repartition(3), str(tmp_path / "result"), single_file=True
    )
    [file] = (tmp_path / "result").glob("part-*")
    header, *lines = file.read_text().splitlines()
    assert (header, sorted(lines)) == ("ID,item_cnt_month", ["0,0.0", "1,0.5", "2,1.0"])


def test_every_sale_is_either_accepted_or_quarantined(spark, awkward_dir, tmp_path):
    violations = validate_sales(spark, awkward_dir, str(tmp_path))
    accepted, quarantined = (
        spark.read.parquet(str(tmp_path / "validated_sales" / f"status={status}"))
        for status in ("accepted", "quarantined")
    )
    assert_same_rows(
        accepted.union(quarantined).drop("problems"), read_sales(spark, awkward_dir)
    )
    assert_same_rows(
        quarantined.select("row_id"), violations.select("row_id").distinct()
    )


def test_stages_read_upstream_output_and_report_row_counts(
    spark, awkward_dir, tmp_path
):
    clean = build_clean_sales(spark, awkward_dir, str(tmp_path))
    features = build_feature_table(spark, str(tmp_path), str(tmp_path), 22, 23)

    join_counts = (
        spark.read.parquet(str(tmp_path / "clean_report"))
        .select("step", "n_rows")
        .distinct()
    )
    n_sales = read_sales(spark, awkward_dir).count()
    assert dict(join_counts.collect()) == {
        "before_joins": n_sales,
        "after_joins": clean.count(),
    }
    fences = (
        spark.read.parquet(str(tmp_path / "features_report"))
        .orderBy("step_no")
        .collect()
    )
    assert clean.count() == fences[0].n_in > fences[-1].n_kept > features.count()
    max_period_by_split = dict(
        features.groupBy("split").max("date_block_num").collect()
    )
    assert max_period_by_split == {"train": 21, "val": 22, "test": 23}


def test_reports_write_auxiliary_tables(spark, awkward_dir, tmp_path):
    first_look_report(spark, awkward_dir, str(tmp_path))
    last_step = (
        outlier_chain_bounds(spark, awkward_dir, str(tmp_path))
        .orderBy("step_no")
        .tail(1)
    )
    outputs = {path.name: spark.read.parquet(str(path)) for path in tmp_path.iterdir()}
    assert outputs["trimmed_sales"].count() == last_step[0].n_kept
    assert_same_rows(outputs["sales_by_brand"], sales_by_brand(spark, awkward_dir))
    assert {"sales_by_date", "promo_sales_by_date", "price_units_correlation"} < set(
        outputs
    )


def test_scratch_dirs_are_created_under_checkpoint_dir(spark, configure, tmp_path):
    get_shared_dir(spark)
    configure("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    configure(CHECKPOINT_DIR_KEY, str(tmp_path))
    first_dir = resolve_output_dir(spark)
    second_dir = resolve_output_dir(spark)
    assert sorted(map(str, tmp_path.iterdir())) == sorted([first_dir, second_dir])


def test_cluster_does_not_fall_back_to_local_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        get_shared_dir(cluster_session)


def test_concurrent_actions_preserve_result_order_and_propagate_errors(spark):
    assert run_concurrently(spark, spark.range(3).count, spark.range(1).count) == [3, 1]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, spark.range(3).count, lambda: 1 / 0)


def test_quarantine_uses_concurrent_writers_to_avoid_sort(spark, tmp_path, monkeypatch):
    conf_key = "spark.sql.maxConcurrentOutputFileWriters"
    original_parquet = DataFrameWriter.parquet
    writer_limits = []

    def parquet_spy(writer, path):
        writer_limits.append(int(spark.conf.get(conf_key)))
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    df = spark.range(0, 5, 1, 1)
    result = write_with_quarantine(df, df.id % 2 == 1, str(tmp_path))
    assert min(writer_limits) >= 2 and spark.conf.get(conf_key) == "0"
    assert collect_sorted_rows(result.accepted) == [(0,), (2,), (4,)]
    assert collect_sorted_rows(result.quarantined) == [(1,), (3,)]
