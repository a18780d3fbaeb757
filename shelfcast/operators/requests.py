"""Features for forecast requests, which specify only a period, a shop and an item."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.dates import period_month
from shelfcast.functions.numeric import clip, row_mean
from shelfcast.operators.enrichment import UNKNOWN_CATEGORY, normalize_catalog_keys
from shelfcast.operators.lookups import Lookup, attach
from shelfcast.operators.monthly import (
    month_lag_name,
    month_mean_name,
    with_recent_units,
)
from shelfcast.operators.quality import any_null
from shelfcast.runtime import run_concurrently
from shelfcast.schemas import FEATURE_TABLE, SHOP_ITEM_KEY, PERIOD

REQUEST_KEY = (PERIOD, *SHOP_ITEM_KEY)
# The range of units to which forecasts are clipped.
FORECAST_BOUNDS = (0.0, 20.0)

# Default request features for the daily model: a day in mid-March, no promotion and no history.
DEFAULT_PREDICTORS = {
    "sale_month": 3,
    "brand_id": 0,
    "item_price": 1,
    "discamount": 0,
    "promo": 0,
    "size_disc": 0,
    "spec_promo": 0,
    "days_with_0_balance": 0,
    "item_category": 0,
    "sale_day": 15,
    "day_of_week": 3,
    "week_of_year": 12,
    "lag_1": 0,
    "lag_2": 0,
    "rolling_mean_3": 0,
    "log_item_price": 0,
}

MONTHLY_PREDICTORS = (
    *REQUEST_KEY,
    "sale_month",
    "brand_id",
    "item_category_id",
    month_lag_name(1),
    month_lag_name(2),
    month_mean_name(3),
)


def clip_forecast(
    units: Column, bounds: tuple[float, float] = FORECAST_BOUNDS
) -> Column:
    """Clip predicted units to `bounds` and alias the result as `item_cnt_month`."""
    return clip(units, *bounds).alias("item_cnt_month")


def with_defaults(
    df: DataFrame, defaults: Mapping[str, float] = DEFAULT_PREDICTORS
) -> DataFrame:
    """Set feature columns to constants, cast to match the feature table schema."""
    return df.withColumns(
        {
            name: F.lit(value).cast(FEATURE_TABLE[name].dataType)
            for name, value in defaults.items()
        }
    )


def with_default_features(requests: DataFrame) -> DataFrame:
    """Return requests with the daily model's features, using defaults for all non-key columns."""
    return with_defaults(requests.select("request_id", *REQUEST_KEY))


def build_item_lookup(catalog: DataFrame) -> Lookup:
    """Build a lookup of one brand and category per item, taking the minimum id if there are several."""
    min_ids = [F.min(name).alias(name) for name in ("brand_id", "item_category_id")]
    return Lookup.computed(
        normalize_catalog_keys(catalog).groupBy("item_id").agg(*min_ids), ["item_id"]
    )


def with_item_attributes(
    df: DataFrame, item_lookup: Lookup, spread_by: Sequence[str]
) -> DataFrame:
    """Add each item's brand and category, or their defaults if the catalogue has none."""
    defaults = {
        "brand_id": DEFAULT_PREDICTORS["brand_id"],
        "item_category_id": UNKNOWN_CATEGORY["item_category_id"],
    }
    return attach(df, item_lookup, spread_by=spread_by).fillna(defaults)


def with_history_features(
    requests: DataFrame, sales: DataFrame, item_lookup: Lookup
) -> DataFrame:
    """Return requests with the monthly model's features, using only data from before their period."""
    history_df = with_recent_units(requests, sales, n_months=3).withColumns(
        {
            "sale_month": period_month(F.col(PERIOD)),
            month_mean_name(3): row_mean(
                [F.col(month_lag_name(lag)) for lag in (3, 2, 1)]
            ),
        }
    )
    enriched_df = with_item_attributes(
        history_df, item_lookup, spread_by=["request_id"]
    )
    return enriched_df.select("request_id", *MONTHLY_PREDICTORS)


def classify_request_history(requests: DataFrame, sales: DataFrame) -> DataFrame:
    """Classify each request's `history` from the sales before its period.

    The first matching label applies: 'incomplete' (a key column is null), 'new_shop' or 'new_item'
    (no prior sales), 'new_pair' (no prior sales of the item in that shop), 'dormant' (0 units in
    each of the last three months), otherwise 'active'.
    """
    pair_lookup = Lookup.computed(
        sales.groupBy(*SHOP_ITEM_KEY).agg(F.min(PERIOD).alias("pair_since")),
        SHOP_ITEM_KEY,
    )

    def build_first_period_lookup(key: str, output_col: str) -> Lookup:
        return Lookup.computed(
            pair_lookup.rows.groupBy(key).agg(F.min("pair_since").alias(output_col)),
            [key],
        )

    def is_new(first_period_col: str) -> Column:
        return F.isnull(first_period_col) | (F.col(first_period_col) >= F.col(PERIOD))

    history_df, shop_lookup, item_lookup = run_concurrently(
        sales.sparkSession,
        lambda: with_recent_units(requests, sales, n_months=3),
        lambda: build_first_period_lookup("shop_id", "shop_since"),
        lambda: build_first_period_lookup("item_id", "item_since"),
    )
    status = (
        F.when(any_null(REQUEST_KEY), "incomplete")
        .when(is_new("shop_since"), "new_shop")
        .when(is_new("item_since"), "new_item")
        .when(is_new("pair_since"), "new_pair")
        .when(
            F.greatest(*(F.abs(month_lag_name(lag)) for lag in (1, 2, 3))) == 0,
            "dormant",
        )
        .otherwise("active")
    )
    enriched_df = attach(
        history_df, pair_lookup, shop_lookup, item_lookup, spread_by=["request_id"]
    )
    return enriched_df.select("request_id", *REQUEST_KEY, status.alias("history"))
