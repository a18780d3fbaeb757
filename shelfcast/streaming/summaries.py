"""Running aggregates by day, brand and item. Micro-batches are pre-aggregated before shuffling."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from shelfcast.functions.numeric import row_mean, total
from shelfcast.operators.quality import take_first_per_key, prefilter_by_hash
from shelfcast.runtime import checkpoint_df
from shelfcast.schemas import DATE, DOUBLE, LONG, TIME_ORDER, UNITS, build_schema
from shelfcast.sources.incremental import Delivery
from shelfcast.streaming.job import ForeachBatchJob


class DailySales(ForeachBatchJob):
    """Maintain daily row counts, units and promotional units, partitioned by year."""

    name = "daily_sales"

    def __init__(self, spark: SparkSession, output_dir: str | None = None) -> None:
        super().__init__(spark, output_dir)
        schema = build_schema(
            sale_date=DATE, n_rows=LONG, units=DOUBLE, promo_units=DOUBLE
        )
        self.days = self.table("days", schema, F.year("sale_date"))

    def apply(self, delivery: Delivery, batch_df: DataFrame) -> None:
        increments_df = batch_df.filter(F.isnotnull("sale_date")).select(
            "sale_date",
            F.lit(1).alias("n_rows"),
            F.col(UNITS).alias("units"),
            F.when(F.col("promo") == 1, F.col(UNITS)).alias("promo_units"),
        )
        self.days.add_up(delivery, increments_df, ["sale_date"])

    def result(self) -> DataFrame:
        return self.days.read()


class BrandStatistics(ForeachBatchJob):
    """Maintain the brand lookup table as running sums, tracking seen items for distinct counts."""

    name = "brand_stats"

    _SUMS = build_schema(
        brand_id=LONG,
        n_items=LONG,
        units=DOUBLE,
        price_sum=DOUBLE,
        n_prices=LONG,
        discount_sum=DOUBLE,
        n_discounts=LONG,
    )
    _ITEMS = build_schema(brand_id=LONG, item_id=LONG)

    def __init__(self, spark: SparkSession, output_dir: str | None = None) -> None:
        super().__init__(spark, output_dir)
        self.sums = self.keyed_table("sums", self._SUMS, "brand_id")
        self.counted_items = self.table("counted_items", self._ITEMS)

    def apply(self, delivery: Delivery, batch_df: DataFrame) -> None:
        totals_df = checkpoint_df(
            batch_df.filter(F.isnotnull("brand_id"))
            .groupBy(*self._ITEMS.names)
            .agg(
                F.sum(UNITS).alias("units"),
                F.sum("item_price").alias("price_sum"),
                F.count("item_price").alias("n_prices"),
                F.sum("discamount").alias("discount_sum"),
                F.count("discamount").alias("n_discounts"),
            )
        )
        seen_df = prefilter_by_hash(
            self.counted_items.read(), totals_df.select(*self._ITEMS.names)
        )
        increments_df = checkpoint_df(
            totals_df.join(
                seen_df.withColumn("counted", F.lit(True)), self._ITEMS.names, "left"
            )
            .withColumn(
                "n_items", (F.isnotnull("item_id") & F.isnull("counted")).cast("bigint")
            )
            .drop("counted")
        )
        # Update the sums first, so a batch retried after a failure still counts its items as new.
        self.sums.update(delivery, increments_df, self._added)
        self.counted_items.append(delivery, increments_df.filter(F.col("n_items") == 1))
        self.counted_items.fold_appends(lambda df: df)

    def _added(self, state_df: DataFrame, increments_df: DataFrame) -> DataFrame:
        sums = (
            total(name).alias(name) for name in self._SUMS.names if name != "brand_id"
        )
        return (
            state_df.unionByName(increments_df.drop("item_id"))
            .groupBy("brand_id")
            .agg(*sums)
        )

    def result(self) -> DataFrame:
        return self.sums.read().select(
            "brand_id",
            F.col("n_items").alias("unique_items_per_brand"),
            F.col("units").alias("total_sales_per_brand"),
            F.try_divide("price_sum", "n_prices").alias("avg_price_per_brand"),
            F.try_divide("discount_sum", "n_discounts").alias("avg_discount_per_brand"),
        )


class ItemHistory(ForeachBatchJob):
    """Track each item's three latest sales by date, enough for its next sale's lag features."""

    name = "item_history"

    _DEPTH = 3
    _SALE = build_schema(sale_date=DATE, row_id=LONG, item_cnt_day=DOUBLE)

    def __init__(self, spark: SparkSession, output_dir: str | None = None) -> None:
        super().__init__(spark, output_dir)
        schema = build_schema(item_id=LONG, n_rows=LONG, latest=ArrayType(self._SALE))
        self.items = self.keyed_table("items", schema, "item_id")

    def apply(self, delivery: Delivery, batch_df: DataFrame) -> None:
        self.items.update(
            delivery, batch_df.dropna(subset=["item_id", "sale_date"]), self._advanced
        )

    def _advanced(self, state_df: DataFrame, sales: DataFrame) -> DataFrame:
        counts_df = sales.groupBy("item_id").agg(F.count("*").alias("n_rows"))
        latest = take_first_per_key(
            sales, ["item_id"], list(map(F.desc, TIME_ORDER)), self._DEPTH
        )
        incoming_df = latest.select(
            "item_id", F.array(F.struct(*self._SALE.names)).alias("latest")
        )
        # The collected list is bounded: at most three existing and three new sales per item.
        sorted_sales = F.sort_array(F.flatten(F.collect_list("latest")), asc=False)
        return (
            state_df.unionByName(counts_df, allowMissingColumns=True)
            .unionByName(incoming_df, allowMissingColumns=True)
            .groupBy("item_id")
            .agg(
                F.sum("n_rows").alias("n_rows"),
                F.slice(sorted_sales, 1, self._DEPTH).alias("latest"),
            )
        )

    def result(self) -> DataFrame:
        latest_sales = [F.get("latest", offset) for offset in range(self._DEPTH)]
        return self.items.read().select(
            "item_id",
            "n_rows",
            latest_sales[0]["sale_date"].alias("last_date"),
            latest_sales[0]["row_id"].alias("last_row_id"),
            latest_sales[0][UNITS].alias("lag_1"),
            latest_sales[1][UNITS].alias("lag_2"),
            row_mean([sale[UNITS] for sale in latest_sales]).alias("rolling_mean_3"),
        )


def stream_daily_sales(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream sales into daily totals by sale date, regardless of how late they arrive."""
    return DailySales(spark, output_dir).replay(data_dir)


def stream_brand_stats(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream sales into per-brand statistics with exact distinct item counts."""
    return BrandStatistics(spark, output_dir).replay(data_dir)


def stream_item_lag_state(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream sales into each item's current lag features and rolling mean, ordered by sale date."""
    return ItemHistory(spark, output_dir).replay(data_dir)
