"""Parse XLSX workbooks into typed rows. Python workers unzip files and Spark casts the cells."""

from functools import partial

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import DataType, DateType

from shelfcast.functions.dates import date_from_serial
from shelfcast.functions.parsing import parse_as, parse_number
from shelfcast.runtime import ensure_parallelism
from shelfcast.schemas import FileLayout
from shelfcast.sources import sheet_cells

cloudpickle.register_pickle_by_value(sheet_cells)


def extract_sheet_rows(files_df: DataFrame, layout: FileLayout) -> DataFrame:
    """Extract raw rows from each workbook of `layout.kind` with `sheet_cells.read_first_sheet`."""
    workbooks_df = files_df.where(F.col("kind") == layout.kind).select(
        "file_id", "content"
    )
    return ensure_parallelism(workbooks_df, "file_id").mapInArrow(
        partial(sheet_cells.unpack_workbooks, headers=layout.headers),
        from_arrow_schema(sheet_cells.ROW_SCHEMA),
    )


def build_typed_columns(layout: FileLayout) -> dict[str, Column]:
    """Build a cast expression per declared column, for the data rows of `extract_sheet_rows`."""
    from_1904 = F.col("from_1904") if layout.own_date_system else False
    return {
        field.name: _cast_cell(F.get("cells", index), field.dataType, from_1904)
        for index, field in enumerate(layout.schema)
    }


def parse_workbooks(files_df: DataFrame, layout: FileLayout) -> DataFrame:
    """Parse the first sheet of each workbook of `layout.kind` into typed rows.

    Rows include `file_id` and `row_no`. Columns are matched by their header in row 1, and missing
    columns are null. An unreadable file yields a single row with the error in `problem`. Workbooks
    are not splittable, but XLSX limits a sheet to about a million rows, which bounds the work one
    file adds to a task.
    """
    rows_df = extract_sheet_rows(files_df, layout).where(~F.col("row_no").eqNullSafe(1))
    typed_columns = (
        column.alias(name) for name, column in build_typed_columns(layout).items()
    )
    return rows_df.select("file_id", "row_no", *typed_columns, "problem")


def strip_cell_type_prefix(cell: Column) -> Column:
    """Return an extracted cell's value without its one-character type prefix."""
    return F.substr(cell, F.lit(2))


def _cast_cell(cell: Column, data_type: DataType, from_1904: Column | bool) -> Column:
    raw_value = strip_cell_type_prefix(cell)
    value = F.when(~cell.startswith(sheet_cells.OTHER), parse_as(raw_value, data_type))
    if isinstance(data_type, DateType):
        date_value = date_from_serial(parse_number(raw_value), from_1904)
        return F.when(cell.startswith(sheet_cells.NUMBER), date_value).otherwise(value)
    return value
