"""Lags and rolling means by calendar month, treating months without sales as 0.

Sales are aggregated by key and month before any window function runs, so each window partition
has at most one row per month regardless of sales volume.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.dates import period_month
from shelfcast.functions.numeric import clip, row_mean
from shelfcast.operators.lookups import Lookup, attach
from shelfcast.operators.reshape import explode_records
from shelfcast.operators.totals import sum_units_by
from shelfcast.schemas import SHOP_ITEM_KEY, PERIOD, UNITS

_LAGS, _MEAN_SIZE = (1, 2), 3


def month_lag_name(offset: int) -> str:
    return f"lag_{offset}_months"


def month_mean_name(size: int) -> str:
    return f"rolling_mean_{size}_months"


def with_month_lags(
    monthly_totals: DataFrame,
    keys: Sequence[str],
    lags: Sequence[int] = _LAGS,
    window_sizes: Sequence[int] = (_MEAN_SIZE,),
) -> DataFrame:
    """Add lags and trailing means of the monthly `units` totals."""
    window = Window.partitionBy(*keys).orderBy(F.col(PERIOD).cast("bigint"))
    frames = {month_lag_name(offset): (offset, offset) for offset in lags}
    frames |= {month_mean_name(size): (size, 1) for size in window_sizes}
    return monthly_totals.withColumns(
        {
            name: F.coalesce(
                F.sum("units").over(window.rangeBetween(-max_lag, -min_lag)), F.lit(0.0)
            )
            / (max_lag - min_lag + 1)
            for name, (max_lag, min_lag) in frames.items()
        }
    )


def build_demand_panel(sales: DataFrame) -> DataFrame:
    """Build a monthly panel with lags, from each shop-item's first sale to the table's last month.

    Only months with sales are sorted. Each row carries its lagged periods and units, which is
    enough to compute the features of the gap-filled months that follow it.
    """
    period, month = F.col(PERIOD), F.col("month")
    last_period = sales.dropna(subset=SHOP_ITEM_KEY).agg(F.max(PERIOD)).scalar()
    window = Window.partitionBy(*SHOP_ITEM_KEY).orderBy(PERIOD)
    row_offsets = range(max(*_LAGS, _MEAN_SIZE) + 1)
    window_cols = {"until": F.lead(PERIOD).over(window) - 1}
    for n in row_offsets:
        window_cols[f"period_{n}"] = F.lag(PERIOD, n).over(window) if n else period
        window_cols[f"units_{n}"] = (
            F.lag("units", n).over(window) if n else F.col("units")
        )

    def lag_units(offset: int) -> Column:
        target_period = month.cast("bigint") - offset
        candidates = (
            F.when(F.col(f"period_{n}") == target_period, F.col(f"units_{n}"))
            for n in row_offsets
        )
        return F.coalesce(*candidates, F.lit(0.0))

    return (
        sum_units_by(sales, [*SHOP_ITEM_KEY, PERIOD])
        .withColumns(window_cols)
        .withColumn(
            "month", F.explode(F.sequence(period, F.coalesce("until", last_period)))
        )
        .select(
            *SHOP_ITEM_KEY,
            month.alias(PERIOD),
            period_month(month).alias("sale_month"),
            lag_units(0).alias("units"),
            *(lag_units(offset).alias(month_lag_name(offset)) for offset in _LAGS),
            (sum(map(lag_units, range(_MEAN_SIZE, 0, -1))) / _MEAN_SIZE).alias(
                month_mean_name(_MEAN_SIZE)
            ),
        )
    )


def with_recent_units(
    requests: DataFrame, sales: DataFrame, n_months: int
) -> DataFrame:
    """Add shop-item unit totals for each of the `n_months` months before a request's period.

    Sales are first filtered to the lookback range covered by the requests.
    """
    period = F.col(PERIOD).cast("bigint")
    [(min_period, max_period)] = (
        requests.agg(F.min(period), F.max(period)).fillna(0).collect()
    )
    offsets = range(1, n_months + 1)
    history = (
        sales.filter(F.col(PERIOD).between(min_period - n_months, max_period - 1))
        .withColumn("back", F.explode(F.lit(list(offsets))))
        .withColumn(PERIOD, period + F.col("back"))
        .filter(F.col(PERIOD).between(min_period, max_period))
        .groupBy(*SHOP_ITEM_KEY, F.col(PERIOD).cast("int").alias(PERIOD))
        .agg(
            *(
                F.sum(F.when(F.col("back") == n, F.col(UNITS))).alias(month_lag_name(n))
                for n in offsets
            )
        )
    )
    joined = attach(
        requests,
        Lookup.computed(history, [*SHOP_ITEM_KEY, PERIOD]),
        spread_by=["request_id"],
    )
    return joined.fillna(0.0, subset=[month_lag_name(offset) for offset in offsets])


def forecast_recursive_mean(
    df: DataFrame, n_months: int, n_horizons: int, bounds: tuple[float, float]
) -> DataFrame:
    """Forecast recursively with a clipped moving average, feeding each month into the next.

    `df` is the output of `with_recent_units`, and its period is the first month to forecast.
    """
    history_cols = [month_lag_name(offset) for offset in range(n_months, 0, -1)]
    records = []
    for horizon in range(1, n_horizons + 1):
        forecast_col = f"forecast_{horizon}"
        mean = row_mean([F.col(name) for name in history_cols[-n_months:]])
        df = df.withColumn(forecast_col, clip(mean, *bounds))
        history_cols.append(forecast_col)
        records.append(
            {
                "horizon": horizon,
                PERIOD: F.col(PERIOD) + (horizon - 1),
                "forecast": F.col(forecast_col),
            }
        )
    return df.select("request_id", explode_records(records))
