"""The clean stage: sales enriched with out-of-stock days and encoded categories."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, Observation, SparkSession

from shelfcast.operators.enrichment import build_category_dictionary, clean_sales
from shelfcast.operators.profiling import (
    counts_to_null_rates,
    compute_null_rates,
    null_count_exprs,
)
from shelfcast.operators.reshape import stack_tables
from shelfcast.runtime import (
    BLOCK_ROWS,
    checkpoint_df,
    freeing_shuffles,
    in_scratch,
    on_local_disks,
    resolve_output_dir,
    run_concurrently,
    create_local_df,
)
from shelfcast.schemas import (
    CATALOG_FILES,
    CLEAN_SALES,
    CLEAN_SALES_OF_FILES,
    NUMBERED_SALE,
    PERIOD,
    SALES_FILES,
    STOCK_FILES,
)
from shelfcast.sources import folders
from shelfcast.sources.csv_tables import read_csv_stage, write_csv
from shelfcast.sources.deliveries import load_text_files, load_workbooks
from shelfcast.sources.stages import read_stage, without_sorting, write_stage
from shelfcast.sources.tables import read_catalog, read_sales, read_table, read_tables

CLEAN_STAGE = "clean"
CLEAN_CSV_STAGE = "clean_csv"

_LOOKUP_TABLES = ("stock_gaps", "item_catalog")


def build_clean_sales(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join stock-outs and categories to the sales and write the result to `clean`.

    The table is partitioned by period. `clean_report` records the row count and each column's null
    rate before and after the joins.
    """
    output_root = resolve_output_dir(spark, output_dir)
    sales = read_sales(spark, data_dir).select(*NUMBERED_SALE.names)
    observation = Observation()

    def write_clean() -> DataFrame:
        observed_df = _enrich_sales(sales, data_dir).observe(
            observation, *null_count_exprs(CLEAN_SALES.names)
        )
        with without_sorting(spark):
            return write_stage(
                observed_df,
                folders.join(output_root, CLEAN_STAGE),
                partition_by=[PERIOD],
            )

    clean_df, rates_before = run_concurrently(
        spark, write_clean, lambda: checkpoint_df(compute_null_rates(sales))
    )
    schema = ", ".join(f"{name} bigint" for name in observation.get)
    rates_after = counts_to_null_rates(
        create_local_df(spark, [observation.get.values()], schema)
    )
    rates_by_step = {"before_joins": rates_before, "after_joins": rates_after}
    write_stage(
        stack_tables("step", rates_by_step), folders.join(output_root, "clean_report")
    )
    return clean_df


def clean_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the clean stage from `data_dir`, or build it in scratch space from the input tables."""
    stage_path = folders.join(data_dir, CLEAN_STAGE)
    if folders.exists(spark, stage_path):
        return read_stage(spark, stage_path, CLEAN_SALES)
    clean_df = _enrich_sales(read_sales(spark, data_dir), data_dir)
    with freeing_shuffles(spark):
        return in_scratch(clean_df)


@contextmanager
def passing_clean_stage(
    spark: SparkSession, data_dir: str, drop_columns: Sequence[str] = ()
) -> Iterator[DataFrame]:
    """Yield the `clean_stage` without `drop_columns`, for use only inside the `with` block."""
    if not folders.exists(spark, folders.join(data_dir, CLEAN_STAGE)):
        sales = read_sales(spark, data_dir)
        if sales.count() > BLOCK_ROWS.of(spark):
            with on_local_disks(
                _enrich_sales(sales, data_dir).drop(*drop_columns)
            ) as clean_df:
                yield clean_df
            return
    yield clean_stage(spark, data_dir).drop(*drop_columns)


def build_clean_sales_from_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest and join the raw sales, stock and catalogue files, and write CSV to `clean_csv`.

    The three ingested tables and their quarantine tables are written alongside it. Each file is
    parsed once.
    """
    output_root = resolve_output_dir(spark, output_dir)
    workbooks = read_table(spark, data_dir, "workbook_files")
    text_files = read_table(spark, data_dir, "csv_files")
    sales, stock, catalog = run_concurrently(
        spark,
        lambda: load_workbooks(workbooks, SALES_FILES, output_root).accepted,
        lambda: load_workbooks(workbooks, STOCK_FILES, output_root).accepted,
        lambda: load_text_files(text_files, CATALOG_FILES, output_root).accepted,
    )
    clean_df = clean_sales(sales, stock, catalog, spread_by=["file_id", "row_no"])
    return write_csv(clean_df, folders.join(output_root, CLEAN_CSV_STAGE))


def load_or_build_clean_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read `clean_csv` from `data_dir`, or build it in scratch space from the raw files."""
    stage_path = folders.join(data_dir, CLEAN_CSV_STAGE)
    if folders.exists(spark, stage_path):
        return read_csv_stage(spark, stage_path, CLEAN_SALES_OF_FILES)
    return build_clean_sales_from_files(spark, data_dir)


def category_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the category name and row count for each `item_category` code in the clean stage."""
    return build_category_dictionary(
        read_sales(spark, data_dir), read_catalog(spark, data_dir)
    )


def clean_missing_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute null rates per clean stage column, showing what the feature job must fill or keep."""
    return compute_null_rates(clean_stage(spark, data_dir))


def _enrich_sales(sales: DataFrame, data_dir: str) -> DataFrame:
    stock, catalog = read_tables(sales.sparkSession, data_dir, _LOOKUP_TABLES).values()
    return clean_sales(sales, stock, catalog).select(*CLEAN_SALES.names)
