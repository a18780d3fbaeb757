"""Audit delivered workbooks for data that ingestion would silently drop or misread."""

import logging
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions.numeric import total
from shelfcast.runtime import in_scratch, resolve_output_path
from shelfcast.schemas import SALES_FILES, STOCK_FILES, FileLayout
from shelfcast.sources.stages import write_reports
from shelfcast.sources.tables import read_table
from shelfcast.sources.workbooks import (
    strip_cell_type_prefix,
    build_typed_columns,
    extract_sheet_rows,
)

logger = logging.getLogger(__name__)


def audit_workbook_deliveries(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report missing and unknown columns, rejected cells and date system per readable workbook.

    Cell counts cover non-empty rows and the expected columns that are present. The first and last
    dates use the workbook's own date system. Writes three reports to `workbook_audit`: the returned
    `summary`, `rejected_cells` with their content, and `quarantine` listing unreadable files.
    """
    files = read_table(spark, data_dir, "workbook_files")
    audit_dfs = (_audit_rows(files, layout) for layout in (SALES_FILES, STOCK_FILES))
    audit_df = in_scratch(reduce(DataFrame.unionByName, audit_dfs))
    is_unreadable = F.isnotnull("problem")
    summary = write_reports(
        spark,
        resolve_output_path(spark, output_dir, "workbook_audit"),
        summary=lambda: _aggregate_by_file(audit_df.filter(~is_unreadable)),
        rejected_cells=lambda: audit_df.select(
            "file_id", "row_no", F.inline("rejected")
        ),
        quarantine=lambda: audit_df.filter(is_unreadable).select(
            "file_id", "kind", "problem"
        ),
    )["summary"]
    workbooks_1904 = summary.filter(F.col("date_system") == 1904)
    [(n_1904, example_file_id)] = workbooks_1904.agg(
        F.count("*"), F.min("file_id")
    ).collect()
    if n_1904:
        logger.warning(
            "%d workbooks count their days from 1904, such as file %d",
            n_1904,
            example_file_id,
        )
    return summary


def _audit_rows(files: DataFrame, layout: FileLayout) -> DataFrame:
    columns = build_typed_columns(replace(layout, own_date_system=True))
    n_cols = len(layout.schema)
    is_header = F.col("row_no") == 1
    is_data = F.col("row_no") > 1
    cells = [
        F.struct(
            F.lit(header).alias("column_name"),
            F.when(value.isNull(), strip_cell_type_prefix(F.get("cells", index))).alias(
                "content"
            ),
        )
        for index, (header, value) in enumerate(
            zip(layout.headers, columns.values(), strict=True)
        )
    ]
    rejected = F.filter(F.array(*cells), lambda cell: cell["content"].isNotNull())
    return extract_sheet_rows(files, layout).select(
        *(
            "file_id",
            F.lit(layout.kind).alias("kind"),
            "row_no",
            "from_1904",
            "problem",
        ),
        F.lit(n_cols).alias("n_expected"),
        F.size(F.array_compact(F.slice("cells", 1, n_cols))).alias("n_filled"),
        F.when(is_header, F.size("cells") - n_cols).alias("n_unknown"),
        F.when(is_data, rejected).alias("rejected"),
        F.when(is_data, columns.get("sale_date")).cast("date").alias("sale_date"),
    )


def _aggregate_by_file(audit_df: DataFrame) -> DataFrame:
    is_data = F.col("row_no") > 1
    n_present = F.max(F.when(~is_data, F.col("n_filled")))
    n_filled = total(F.when(is_data, F.col("n_filled")))
    n_rejected = total(F.array_size("rejected"))
    return audit_df.groupBy("file_id", "kind").agg(
        (F.max("n_expected") - n_present).alias("n_absent"),
        F.max("n_unknown").alias("n_unknown"),
        (n_filled - n_rejected).alias("n_valid"),
        (F.count_if(is_data) * n_present - n_filled).alias("n_empty"),
        n_rejected.alias("n_rejected"),
        F.when(F.max("from_1904"), 1904).otherwise(1900).alias("date_system"),
        F.min("sale_date").alias("first_date"),
        F.max("sale_date").alias("last_date"),
    )
