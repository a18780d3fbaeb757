"""Synthetic input tables and files for tests, including deliberately malformed values."""

import io
import random
import zipfile
from dataclasses import dataclass
from datetime import UTC, date, datetime, time, timedelta
from pathlib import Path
from xml.sax.saxutils import escape

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from shelfcast.schemas import INPUT_TABLES, SALE

HOT_ITEM_ID = 12
HOT_DATE = date(2019, 12, 31)
ITEM_IDS = [-3, 2, 10, 100, 7_000_000_000, 2**53 + 1]
SHOP_IDS = [2, 10, 5_000_000_000]


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write all input tables to `data_dir` as Parquet. Omitted tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, schema in INPUT_TABLES.items():
        table = pa.Table.from_pylist(tables.get(name, []), to_arrow_schema(schema))
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


def make_sale(row_id: int, day: date = date(2019, 5, 6), **overrides) -> dict:
    """Build a valid sales record loaded at the following midnight UTC, then apply `overrides`."""
    return {
        "row_id": row_id,
        "sale_date": day,
        "date_block_num": 12 * (day.year - 2018) + day.month - 1,
        "sale_year": day.year,
        "sale_month": day.month,
        "sale_week": day.isocalendar().week,
        "shop_id": 1,
        "item_id": 1,
        "brand_id": 1,
        "item_cnt_day": 1.0,
        "item_price": 100.0,
        "discamount": 0.0,
        "promo": 0,
        "promo_time": 0,
        "size_disc": 0.0,
        "spec_promo": 0,
        "loaded_at": datetime.combine(day + timedelta(days=1), time(), UTC),
    } | overrides


def make_edge_case_tables() -> dict[str, list[dict]]:
    """Build tables with item and date skew, very large IDs, nulls, duplicates and dirty strings."""
    rng = random.Random(7)
    return {
        "shop_sales": _make_edge_case_sales(rng),
        "stock_gaps": _make_edge_case_stock(rng),
        "item_catalog": _make_edge_case_catalog(),
        "forecast_requests": [
            {
                "request_id": 3 * i - 10,
                "date_block_num": rng.choice([26, 26, 26, 25, 27, 0, None]),
                "shop_id": rng.choice([*SHOP_IDS, 99, None]),
                "item_id": rng.choice([*ITEM_IDS, HOT_ITEM_ID, HOT_ITEM_ID, 99, None]),
                "item_cnt_month": rng.choice([0.0, 0.5, None]),
            }
            for i in range(120)
        ],
    }


def _make_edge_case_sales(rng: random.Random) -> list[dict]:
    row_ids = rng.sample(range(-(2**40), 2**60), 1000)
    sales = []
    for _ in range(900):
        random_date = date(2019, 9, 1) + timedelta(days=rng.randrange(190))
        promo = rng.choice([0, 0, 1, 1, 1, 2])
        price = rng.choice(
            [-1.0, 0.0, 9_990.0, *(rng.randrange(5_000, 15_000) / 100,) * 30]
        )
        row = make_sale(
            row_ids.pop(),
            rng.choice([HOT_DATE, random_date, random_date]),
            shop_id=rng.choice(SHOP_IDS),
            item_id=rng.choice([*ITEM_IDS, *[HOT_ITEM_ID] * 4]),
            brand_id=rng.choice([9, 10, 10, 6_000_000_000]),
            item_cnt_day=float(rng.choice([-2, 0, 1, 1, 1, 2, 2, 3, 25]) + promo),
            item_price=price,
            discamount=float(promo * rng.choice([1, 5, 7, 11, 12, 300])),
            promo=promo,
            promo_time=promo * rng.choice([3, 7, 7, 10, 14, 60]),
            size_disc=5.0 * promo,
        )
        row["loaded_at"] += timedelta(days=rng.choice([0] * 9 + [70]))
        row["date_block_num"] += rng.choice([0] * 19 + [1])
        sales.append(row | {name: None for name in SALE.names if rng.random() < 0.04})
    for row in sales:
        if row["sale_date"] and row["sale_date"].month == 10:
            row["item_price"] = row["item_cnt_day"] = None
    sales += [sales[0] | {"row_id": row_ids.pop()} for _ in range(40)]
    sales += [row | {"row_id": row_ids.pop()} for row in sales[1:40]]
    sales.append(
        make_sale(row_ids.pop(), date(2017, 12, 31), item_id=2, item_price=None)
    )
    sales.append(
        make_sale(row_ids.pop(), date(2018, 12, 31), shop_id=77, item_cnt_day=None)
    )
    sales.append(
        make_sale(row_ids.pop(), date(2020, 2, 29), shop_id=78, item_id=78, brand_id=78)
    )
    sales.append(
        make_sale(row_ids.pop(), shop_id=79, item_id=None, brand_id=79, discamount=None)
    )
    sales.append(make_sale(row_ids.pop(), sale_date=date(2300, 1, 1)))
    rng.shuffle(sales)
    return sales


def _make_edge_case_stock(rng: random.Random) -> list[dict]:
    raw_days = [
        "3",
        "7.0",
        " 7",
        "07",
        "7.5",
        "7,5",
        "-1",
        "99",
        "n/a",
        "NaN",
        "",
        "1e1",
        "4\n",
        None,
    ]
    rows = [
        {
            "store": rng.choice([*SHOP_IDS * 4, 55, None]),
            "itemid": rng.choice([*ITEM_IDS, HOT_ITEM_ID, HOT_ITEM_ID, 55, None]),
            "stock_month": month,
            "stock_year": year,
            "days_with_0_balance": rng.choice(raw_days),
        }
        for year, month in [(2019, 11), (2019, 12), (2020, 1), (2020, 2), (None, 2)]
        * 20
    ]
    return rows + rows[:10]


def _make_edge_case_catalog() -> list[dict]:
    rows = [
        ("12", 10, 4, "Духи"),
        ("12", 9, 5, "духи"),
        ("2", None, 4, "Духи\u00a0"),
        ("2", None, 4, "Духи\u00a0"),
        ("10", 10, None, ""),
        ("10", 11, -1, None),
        ("-3", 1, 6, "\U0001f484"),
        ("7000000000", 1, 7, "\uff3a"),
        ("9007199254740993", 1, 8, 'a;"b"\nc'),
        ("0100", 1, 9, "padded"),
        (" 100", 1, 9, "spaced"),
        ("100.0", 1, 9, "decimal"),
        ("555", 1, 9, "never sold"),
        (None, 1, 9, "no id"),
    ]
    return [
        dict(zip(INPUT_TABLES["item_catalog"].names, row, strict=True)) for row in rows
    ]


def make_file_rows(kind: str, *contents: bytes, first_id: int = 1) -> list[dict]:
    return [
        {
            "file_id": file_id,
            "kind": kind,
            "file_name": f"{kind}_{file_id}",
            "content": content,
        }
        for file_id, content in enumerate(contents, start=first_id)
    ]


@dataclass(frozen=True)
class RawCell:
    """A workbook cell defined by its XLSX type code and inner XML."""

    kind: str
    xml: str


def make_workbook(
    rows: dict[int, list],
    shared_strings: bool = False,
    cut_sheet_at: int | None = None,
    from_1904: bool = False,
) -> bytes:
    """Build an XLSX file with `rows` (keyed by row number) on the first sheet, `sheet2.xml`."""
    main_ns = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
    rels_ns = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    strings = []

    def render_cell(cell_ref: str, value) -> str:
        if isinstance(value, str):
            text = f'<t xml:space="preserve">{escape(value)}</t>'
            strings.append(f"<si>{text}</si>")
            shared_cell = RawCell("s", f"<v>{len(strings) - 1}</v>")
            value = (
                shared_cell
                if shared_strings
                else RawCell("inlineStr", f"<is>{text}</is>")
            )
        elif not isinstance(value, RawCell):
            return "" if value is None else f'<c r="{cell_ref}"><v>{value}</v></c>'
        return f'<c r="{cell_ref}" t="{value.kind}">{value.xml}</c>'

    def render_sheet(rows_by_number: dict[int, list]) -> str:
        lines = [
            f'<row r="{row_number}">'
            + "".join(
                render_cell(f"{chr(65 + col_index)}{row_number}", value)
                for col_index, value in enumerate(row)
            )
            + "</row>"
            for row_number, row in rows_by_number.items()
        ]
        return f'<worksheet xmlns="{main_ns}"><sheetData>{"".join(lines)}</sheetData></worksheet>'

    parts = {
        "xl/worksheets/sheet1.xml": render_sheet({1: ["notes"], 2: ["not data"]}),
        "xl/worksheets/sheet2.xml": render_sheet(rows)[:cut_sheet_at],
        "xl/sharedStrings.xml": f'<sst xmlns="{main_ns}">{"".join(strings)}</sst>',
        "xl/workbook.xml": f'<workbook xmlns="{main_ns}" xmlns:r="{rels_ns}">'
        f'<workbookPr date1904="{from_1904:d}"/><sheets>'
        '<sheet name="data" sheetId="2" r:id="b"/><sheet name="notes" sheetId="1" r:id="a"/>'
        "</sheets></workbook>",
        "xl/_rels/workbook.xml.rels": "<Relationships>"
        f'<Relationship Id="a" Type="{rels_ns}/worksheet" Target="worksheets/sheet1.xml"/>'
        f'<Relationship Id="b" Type="{rels_ns}/worksheet" Target="/xl/worksheets/sheet2.xml"/>'
        f'<Relationship Id="c" Type="{rels_ns}/sharedStrings" Target="sharedStrings.xml"/>'
        "</Relationships>",
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, content in parts.items():
            archive.writestr(name, content)
    return buffer.getvalue()
