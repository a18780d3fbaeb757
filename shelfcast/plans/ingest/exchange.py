"""Export tables for systems that only accept text files."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.runtime import resolve_output_path
from shelfcast.schemas import NUMBERED_SALE
from shelfcast.sources.csv_tables import write_csv
from shelfcast.sources.tables import read_sales


def stage_csv_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export sales as CSV to `sales_export` and read them back as a downstream job would."""
    sales = read_sales(spark, data_dir).select(*NUMBERED_SALE.names)
    return write_csv(sales, resolve_output_path(spark, output_dir, "sales_export"))
