"""Schema definitions for the input tables, delivered files and stage tables."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql.types import (
    BinaryType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
STRING = StringType()
DATE = DateType()

UNITS = "item_cnt_day"
PERIOD = "date_block_num"
STOCK_DAYS = "days_with_0_balance"
SHOP_ITEM_KEY = ("shop_id", "item_id")
SALE_KEY = ("sale_date", *SHOP_ITEM_KEY)
TIME_ORDER = ("sale_date", "row_id")
DELIVERY_ORDER = ("file_id", "row_no")
MEASURES = (UNITS, "item_price", "discamount", "promo_time", "size_disc")


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def get_column_types(schema: StructType) -> dict[str, DataType]:
    """Map column names to types for deriving another schema. The inverse of `build_schema`."""
    return {column.name: column.dataType for column in schema}


# Sale columns as reported by a shop. Ingestion adds row_id and loaded_at.
SALE = build_schema(
    sale_date=DATE,
    date_block_num=INT,
    sale_year=INT,
    sale_month=INT,
    sale_week=INT,
    shop_id=LONG,
    item_id=LONG,
    brand_id=LONG,
    item_cnt_day=DOUBLE,
    item_price=DOUBLE,
    discamount=DOUBLE,
    promo=INT,
    promo_time=INT,
    size_disc=DOUBLE,
    spec_promo=INT,
)
NUMBERED_SALE = build_schema(row_id=LONG, **get_column_types(SALE))

SHOP_SALES = build_schema(**get_column_types(NUMBERED_SALE), loaded_at=TimestampType())
STOCK_GAPS = build_schema(
    store=LONG, itemid=LONG, stock_month=INT, stock_year=INT, days_with_0_balance=STRING
)
ITEM_CATALOG = build_schema(
    item_id=STRING, brand_id=LONG, item_category_id=LONG, item_category=STRING
)
FORECAST_REQUESTS = build_schema(
    request_id=LONG,
    date_block_num=INT,
    shop_id=LONG,
    item_id=LONG,
    item_cnt_month=DOUBLE,
)
DELIVERED_FILES = build_schema(
    file_id=LONG, kind=STRING, file_name=STRING, content=BinaryType()
)

INPUT_TABLES = {
    "shop_sales": SHOP_SALES,
    "stock_gaps": STOCK_GAPS,
    "item_catalog": ITEM_CATALOG,
    "forecast_requests": FORECAST_REQUESTS,
    "workbook_files": DELIVERED_FILES,
    "csv_files": DELIVERED_FILES,
}

_ENRICHMENT_TYPES = {STOCK_DAYS: DOUBLE, "item_category_id": LONG, "item_category": INT}
CLEAN_SALES = build_schema(**get_column_types(NUMBERED_SALE), **_ENRICHMENT_TYPES)
CLEAN_SALES_OF_FILES = build_schema(
    file_id=LONG, row_no=INT, **get_column_types(SALE), **_ENRICHMENT_TYPES
)
FEATURE_TABLE = build_schema(
    row_pos=LONG,
    row_id=LONG,
    split=STRING,
    date_block_num=INT,
    sale_month=INT,
    shop_id=LONG,
    item_id=LONG,
    brand_id=LONG,
    item_cnt_day=DOUBLE,
    item_price=DOUBLE,
    discamount=DOUBLE,
    promo=INT,
    size_disc=DOUBLE,
    spec_promo=INT,
    days_with_0_balance=DOUBLE,
    item_category_id=LONG,
    item_category=INT,
    sale_day=INT,
    day_of_week=INT,
    week_of_year=INT,
    lag_1=DOUBLE,
    lag_2=DOUBLE,
    rolling_mean_3=DOUBLE,
    log_item_price=DOUBLE,
)


@dataclass(frozen=True)
class FileLayout:
    """The schema, header mapping and parsing options for one kind of delivered file."""

    kind: str
    schema: StructType
    spelled: Mapping[str, str] = field(default_factory=dict)
    separator: str = ","
    encoding: str = "utf-8"
    # Text records missing a value in any of these columns are quarantined.
    required: tuple[str, ...] = ()
    # Whether to honor a workbook's 1904 date system instead of always using the 1900 system.
    own_date_system: bool = False

    @property
    def headers(self) -> list[str]:
        """The source file header for each column of the schema."""
        return [self.spelled.get(name, name) for name in self.schema.names]


SALES_FILES = FileLayout(
    "sales",
    SALE,
    {
        "sale_date": "date",
        "sale_year": "Year",
        "sale_month": "Month",
        "sale_week": "week",
    },
)
_STOCK_HEADERS = {
    "stock_month": "month",
    "stock_year": "year",
    STOCK_DAYS: "days with 0 balance",
}
STOCK_FILES = FileLayout(
    "stock",
    build_schema(
        shop_id=LONG,
        item_id=LONG,
        stock_month=INT,
        stock_year=INT,
        days_with_0_balance=DOUBLE,
    ),
    {"shop_id": "store", "item_id": "itemid", **_STOCK_HEADERS},
)
# The same files with the source system's column names and out-of-stock days kept as raw strings.
RAW_STOCK_FILES = FileLayout("stock", STOCK_GAPS, _STOCK_HEADERS)
CATALOG_FILES = FileLayout(
    "catalog", ITEM_CATALOG, separator=";", encoding="windows-1251"
)
REQUEST_FILES = FileLayout(
    "requests", FORECAST_REQUESTS, {"request_id": "ID"}, separator=";"
)
