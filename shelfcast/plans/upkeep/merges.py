"""Incremental merges of sales deliveries into the monthly totals and current sales tables."""

from collections.abc import Iterator, Sequence
from datetime import UTC, date, datetime, time
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions.dates import period_of
from shelfcast.functions.numeric import checksum
from shelfcast.operators.quality import any_null, take_first_per_key
from shelfcast.runtime import resolve_output_dir, run_concurrently
from shelfcast.schemas import (
    DOUBLE,
    INT,
    LONG,
    NUMBERED_SALE,
    SHOP_ITEM_KEY,
    PERIOD,
    SALE_KEY,
    SHOP_SALES,
    UNITS,
    build_schema,
)
from shelfcast.sources import folders
from shelfcast.sources.incremental import Delivery, IncrementalTable
from shelfcast.sources.stages import MismatchedStageError
from shelfcast.sources.tables import read_sales

# Series name for deliveries from the sales table, numbered by their max load time in microseconds.
_LOAD_TIME_SERIES = "sales table by load time"


class MonthlyTotals:
    """Units and row counts per shop, item and period in `monthly_totals`, partitioned by period."""

    SCHEMA = build_schema(
        shop_id=LONG, item_id=LONG, date_block_num=INT, units=DOUBLE, n_rows=LONG
    )
    KEY = (*SHOP_ITEM_KEY, PERIOD)

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        path = folders.join(output_dir, "monthly_totals")
        self.table = IncrementalTable(spark, path, self.SCHEMA, partition=F.col(PERIOD))

    def add(self, delivery_name: str, sales: DataFrame) -> None:
        """Add sales to the totals of their periods. No-op if the delivery was already applied."""
        self._add(Delivery(delivery_name), sales)

    def catch_up(self, sales: DataFrame, cutoffs: Sequence[str]) -> None:
        """Add unprocessed sales, then replay the last delivery to simulate a retry."""
        projected_df = sales.select("row_id", "loaded_at", *self.KEY, UNITS)
        [deliveries] = _find_pending_deliveries(
            projected_df, _Feed(self.table, F.lit(True), cutoffs)
        )
        for delivery, batch_df, _ in [*deliveries, *deliveries[-1:]]:
            self._add(delivery, batch_df)

    def _add(self, delivery: Delivery, sales: DataFrame) -> None:
        increments_df = sales.dropna(subset=self.KEY).select(
            *self.KEY, F.col(UNITS).alias("units"), F.lit(1).alias("n_rows")
        )
        self.table.add_up(delivery, increments_df, self.KEY)


class CurrentSales:
    """The latest record per day, shop and item in `current_sales`, partitioned by month.

    Rows with a null key column are written to `current_sales_quarantine`.
    """

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        path = folders.join(output_dir, "current_sales")
        self.table = IncrementalTable(
            spark, path, SHOP_SALES, period_of(F.col("sale_date"))
        )
        self.quarantine = IncrementalTable(spark, f"{path}_quarantine", SHOP_SALES)

    def upsert(self, delivery_name: str, sales: DataFrame) -> None:
        """Insert new keys and replace superseded rows. The order of deliveries does not matter."""
        has_null_key = any_null(SALE_KEY)
        run_concurrently(
            sales.sparkSession,
            lambda: self.table.merge(
                Delivery(delivery_name), sales.filter(~has_null_key), self._newest
            ),
            lambda: self.quarantine.append(
                Delivery(delivery_name), sales.filter(has_null_key)
            ),
        )

    def catch_up(self, sales: DataFrame, cutoffs: Sequence[str]) -> None:
        """Upsert the rows of the sales table that have not been applied yet."""
        has_null_key = any_null(SALE_KEY)
        pending_corrections, pending_rejects = _find_pending_deliveries(
            sales,
            _Feed(self.table, ~has_null_key, cutoffs),
            _Feed(self.quarantine, has_null_key, ()),
        )

        def upsert_corrections() -> None:
            for delivery, batch_df, months in pending_corrections:
                self.table.merge(delivery, batch_df, self._newest, months)

        def quarantine_rejects() -> None:
            for delivery, batch_df, _ in pending_rejects:
                self.quarantine.append(delivery, batch_df)

        run_concurrently(sales.sparkSession, upsert_corrections, quarantine_rejects)

    @staticmethod
    def _newest(existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
        newest_first = [F.desc("loaded_at"), F.desc("row_id")]
        return take_first_per_key(
            existing_df.unionByName(incoming_df), SALE_KEY, newest_first
        )


def refresh_monthly_totals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoffs: Sequence[str] = ("2020-01-01", "2020-02-01"),
) -> DataFrame:
    """Build the monthly totals incrementally, splitting the sales into deliveries by load time.

    Each cutoff date (UTC) is a delivery's exclusive upper bound, and the last delivery is replayed
    to simulate a retry. A rerun merges only newly loaded sales, regardless of the cutoffs. Raises
    `MismatchedStageError` if previously merged sales have changed, or if `merge_delivery` has
    added sales that are not tracked by load time.
    """
    totals = MonthlyTotals(spark, resolve_output_dir(spark, output_dir))
    totals.catch_up(read_sales(spark, data_dir), cutoffs)
    return totals.table.read()


def upsert_sale_corrections(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoffs: Sequence[str] = ("2020-01-01",),
) -> DataFrame:
    """Build the current sales table by upserting each delivery in load time order.

    Each cutoff date (UTC) is a delivery's exclusive upper bound. Reruns have the same guarantees
    as in `refresh_monthly_totals`.
    """
    current_sales = CurrentSales(spark, resolve_output_dir(spark, output_dir))
    current_sales.catch_up(read_sales(spark, data_dir), cutoffs)
    return current_sales.table.read().select(*NUMBERED_SALE.names)


def merge_delivery(
    spark: SparkSession, data_dir: str, delivery: str, output_dir: str
) -> DataFrame:
    """Merge one named delivery of sales into both tables and return the monthly totals."""
    sales = read_sales(spark, data_dir)
    totals = MonthlyTotals(spark, output_dir)
    current_sales = CurrentSales(spark, output_dir)
    run_concurrently(
        spark,
        lambda: totals.add(delivery, sales),
        lambda: current_sales.upsert(delivery, sales),
    )
    return totals.table.read()


class _PendingDelivery(NamedTuple):
    """An unmerged delivery with its rows and their target partitions."""

    delivery: Delivery
    rows: DataFrame
    partitions: list[int]


class _Feed:
    """The sales routed to a table by a predicate, split into deliveries at the cutoffs.

    Each delivery records the cumulative row count and checksum, so the next run can verify that
    the rows it skips match those already merged.
    """

    def __init__(
        self, table: IncrementalTable, predicate: Column, cutoffs: Sequence[str]
    ) -> None:
        self.table = table
        self.takes = predicate
        self.cutoffs = cutoffs
        other_deliveries = table.deliveries()
        self.last = other_deliveries.pop(_LOAD_TIME_SERIES, None)
        if other_deliveries:
            names = sorted(other_deliveries)
            raise MismatchedStageError(
                f"{table.path} already holds the deliveries {names}"
            )

    def delivery_number(self) -> Column:
        """Return the count of cutoffs at or before a row's load time, or null if already merged."""
        cutoff_times = (
            datetime.combine(date.fromisoformat(day), time(), UTC)
            for day in self.cutoffs
        )
        delivery_index = sum(
            ((F.col("loaded_at") >= ts).cast("int") for ts in cutoff_times), F.lit(0)
        )
        if self.last is None:
            return delivery_index
        return F.when(F.unix_micros("loaded_at") > self.last.number, delivery_index)

    def pending(
        self, sales: DataFrame, summaries: dict[int | None, Row]
    ) -> Iterator[_PendingDelivery]:
        """Yield pending deliveries in order, given summaries keyed by `delivery_number`."""
        _, _, n_merged, merged_checksum, _ = summaries.pop(None, (None, None, 0, 0, []))
        if self.last is not None and self.last.note != [n_merged, merged_checksum]:
            path = self.table.path
            raise MismatchedStageError(
                f"The sales that {path} has merged have changed since"
            )
        for min_ts, max_ts, n_rows, batch_checksum, partitions in sorted(
            summaries.values()
        ):
            n_merged = n_merged + n_rows
            merged_checksum = merged_checksum ^ batch_checksum
            delivery = Delivery(_LOAD_TIME_SERIES, max_ts, [n_merged, merged_checksum])
            in_load_window = F.col("loaded_at").between(
                *(F.timestamp_micros(F.lit(ts)) for ts in (min_ts, max_ts))
            )
            yield _PendingDelivery(
                delivery, sales.filter(self.takes & in_load_window), partitions
            )


def _find_pending_deliveries(
    sales: DataFrame, *feeds: _Feed
) -> list[list[_PendingDelivery]]:
    """Return, for each feed, the deliveries loaded after its table's high-water mark.

    All feeds share a single scan, so each sale must match exactly one feed's predicate.
    """

    def select_by_feed(exprs: Sequence[Column]) -> Column:
        case_expr = exprs[-1]
        for feed, expr in zip(feeds[:-1], exprs[:-1], strict=True):
            case_expr = F.when(feed.takes, expr).otherwise(case_expr)
        return case_expr

    loaded_at_micros = F.unix_micros("loaded_at")
    partition_stats = sales.groupBy(
        select_by_feed([F.lit(index) for index in range(len(feeds))]).alias("feed"),
        select_by_feed([feed.delivery_number() for feed in feeds]).alias("delivery"),
        select_by_feed([feed.table.partition_number() for feed in feeds]).alias(
            "partition"
        ),
    ).agg(
        F.min(loaded_at_micros).alias("first"),
        F.max(loaded_at_micros).alias("final"),
        F.count("*").alias("n"),
        checksum(sales.columns).alias("bits"),
    )
    summary_expr = F.struct(
        F.min("first"),
        F.max("final"),
        F.sum("n"),
        F.bit_xor("bits"),
        F.collect_list("partition"),
    )
    summary_rows = (
        partition_stats.groupBy("feed", "delivery").agg(summary_expr).collect()
    )
    summaries: list[dict[int | None, Row]] = [{} for _ in feeds]
    for feed_index, delivery_index, summary in summary_rows:
        summaries[feed_index][delivery_index] = summary
    return [
        list(feed.pending(sales, stats))
        for feed, stats in zip(feeds, summaries, strict=True)
    ]
