"""Run a streaming job against a landing directory populated by an upstream system."""

from typing import Literal

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators.splits import VAL_PERIOD
from shelfcast.sources.tables import read_catalog, read_stock
from shelfcast.streaming.deliveries import WorkbookIntake
from shelfcast.streaming.sales import EnrichedSales, ScoredSales, UniqueSales
from shelfcast.streaming.summaries import BrandStatistics, DailySales, ItemHistory

StreamName = Literal[
    "daily_sales",
    "brand_stats",
    "item_history",
    "unique_sales",
    "workbook_intake",
    "enriched_sales",
    "live_scores",
]

_STANDALONE_JOBS = {
    job.name: job
    for job in (DailySales, BrandStatistics, ItemHistory, UniqueSales, WorkbookIntake)
}


def run_stream(
    spark: SparkSession,
    stream: StreamName,
    landing_dir: str,
    output_dir: str,
    every: str | None = None,
    compact: bool = False,
    data_dir: str | None = None,
    model_path: str | None = None,
    from_period: int = VAL_PERIOD,
) -> DataFrame:
    """Process new files and stop, or keep running at trigger interval `every` (e.g. '1 minute').

    'enriched_sales' requires the stock and catalog tables in `data_dir`, and 'live_scores' requires
    `model_path`. If `compact` is set, small files from earlier batches are compacted first, except
    for 'live_scores'.
    """
    if stream in _STANDALONE_JOBS:
        job = _STANDALONE_JOBS[stream](spark, output_dir)
    elif stream == EnrichedSales.name and data_dir:
        job = EnrichedSales(
            read_stock(spark, data_dir), read_catalog(spark, data_dir), output_dir
        )
    elif stream == ScoredSales.name and model_path:
        job = ScoredSales(spark, model_path, from_period, output_dir)
    else:
        raise ValueError(
            f"The stream {stream!r} is unknown, or lacks its data_dir or model_path"
        )
    if compact:
        job.compact()
    job.start(landing_dir, every).awaitTermination()
    return job.result()
