"""Streaming jobs that enrich, deduplicate or score sales."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from shelfcast.functions.dates import period_of
from shelfcast.models.settings import QUICK, TreeSettings
from shelfcast.models.trees import TreeModel
from shelfcast.operators.enrichment import (
    STOCK_KEY,
    UNKNOWN_CATEGORY,
    select_item_categories,
    parse_stock_days,
)
from shelfcast.operators.lookups import Lookup, attach
from shelfcast.operators.quality import find_new_rows
from shelfcast.operators.splits import VAL_PERIOD
from shelfcast.plans.training.scoring import SALE_MODEL_NAME, store_sale_model
from shelfcast.runtime import resolve_output_dir, create_local_df
from shelfcast.schemas import (
    DATE,
    DOUBLE,
    INT,
    LONG,
    PERIOD,
    SALE,
    STOCK_DAYS,
    STRING,
    build_schema,
)
from shelfcast.sources import folders
from shelfcast.sources.incremental import Delivery
from shelfcast.sources.tables import read_catalog, read_sales, read_stock
from shelfcast.streaming.job import ForeachBatchJob, StreamJob


class EnrichedSales(ForeachBatchJob):
    """Enrich sales with stock-out days and category, using lookup snapshots taken at startup.

    Micro-batches use regular batch joins, so large lookups get the same handling of skewed keys.
    """

    name = "enriched_sales"

    _SCHEMA = build_schema(
        row_id=LONG,
        sale_date=DATE,
        date_block_num=INT,
        shop_id=LONG,
        item_id=LONG,
        brand_id=LONG,
        item_cnt_day=DOUBLE,
        days_with_0_balance=DOUBLE,
        item_category_id=LONG,
        category_name=STRING,
    )

    def __init__(
        self, stock: DataFrame, catalog: DataFrame, output_dir: str | None = None
    ) -> None:
        super().__init__(stock.sparkSession, output_dir)
        self.lookups = (
            Lookup.stored(parse_stock_days(stock), STOCK_KEY),
            Lookup.stored(select_item_categories(catalog), ["item_id"]),
        )
        self.sales = self.table("sales", self._SCHEMA)

    def apply(self, delivery: Delivery, batch_df: DataFrame) -> None:
        enriched_df = attach(batch_df, *self.lookups).fillna(
            {STOCK_DAYS: 0.0, **UNKNOWN_CATEGORY}
        )
        self.sales.append(delivery, enriched_df)

    def result(self) -> DataFrame:
        return self.sales.read()


class UniqueSales(ForeachBatchJob):
    """Deduplicate sales, regardless of how late a duplicate arrives.

    The output table also serves as the deduplication state. Duplicates share a sale date, so each
    batch is compared only against the monthly partitions it touches.
    """

    name = "unique_sales"

    def __init__(self, spark: SparkSession, output_dir: str | None = None) -> None:
        super().__init__(spark, output_dir)
        month = period_of(F.col("sale_date"))
        self.sales = self.table("sales", SALE, month)

    def apply(self, delivery: Delivery, batch_df: DataFrame) -> None:
        incoming_df = batch_df.select(*SALE.names)
        existing_df = self.sales.read_near(batch_df)
        self.sales.append(delivery, find_new_rows(incoming_df, existing_df))

    def result(self) -> DataFrame:
        return self.sales.read()


class ScoredSales(StreamJob):
    """Score sales from `from_period` onward with a saved model and append them to a file sink."""

    name = "live_scores"

    _SCHEMA = build_schema(
        row_id=LONG,
        date_block_num=INT,
        shop_id=LONG,
        actual=DOUBLE,
        predicted=DOUBLE,
        residual=DOUBLE,
    )

    def __init__(
        self,
        spark: SparkSession,
        model_path: str,
        from_period: int,
        output_dir: str | None = None,
    ) -> None:
        super().__init__(spark, output_dir)
        self.model = TreeModel.load(spark, model_path)
        self.from_period = from_period

    def relevant(self, df: DataFrame) -> DataFrame:
        return df.filter(F.col(PERIOD) >= self.from_period)

    def sink(self, stream_df: DataFrame) -> DataStreamWriter:
        scored_df = self.model.score(self.relevant(stream_df))
        writer = scored_df.select(*self._SCHEMA.names).writeStream
        return writer.format("parquet").option("path", self.path("sales"))

    def result(self) -> DataFrame:
        if not folders.exists(self.spark, self.path("sales")):
            return create_local_df(self.spark, [], self._SCHEMA.toDDL())
        return self.spark.read.schema(self._SCHEMA).parquet(self.path("sales"))


def stream_enrich_sales(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream sales into a table enriched with stock-out days and category names."""
    job = EnrichedSales(
        read_stock(spark, data_dir), read_catalog(spark, data_dir), output_dir
    )
    return job.replay(data_dir)


def stream_dedupe_sales(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream sales into a deduplicated table, dropping resent rows but keeping corrections."""
    return UniqueSales(spark, output_dir).replay(data_dir)


def stream_score_sales(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    from_period: int = VAL_PERIOD,
    settings: TreeSettings = QUICK,
) -> DataFrame:
    """Stream and score sales from `from_period` onward with a model trained on earlier months.

    The model is saved as `sale_model` before streaming starts and is reused when a run resumes.
    """
    sales_df = read_sales(spark, data_dir)
    base_dir = resolve_output_dir(spark, output_dir)
    model_path = folders.join(base_dir, SALE_MODEL_NAME)
    if not TreeModel.is_saved(spark, model_path):
        store_sale_model(sales_df, model_path, from_period, settings)
    return ScoredSales(spark, model_path, from_period, base_dir).replay(data_dir)
