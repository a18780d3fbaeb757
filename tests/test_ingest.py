"""Test file ingestion against sequential reference parsers and handcrafted edge cases."""

import csv
import io
import random
import re
import zipfile
from collections import Counter
from datetime import date, timedelta
from decimal import Decimal
from xml.dom import minidom

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from shelfcast.definitions import load_sql_definition
from shelfcast.plans.cleaning.clean_table import (
    build_clean_sales,
    build_clean_sales_from_files,
)
from shelfcast.plans.ingest import deliveries
from shelfcast.schemas import (
    CATALOG_FILES,
    DATE,
    DELIVERED_FILES,
    DOUBLE,
    INT,
    REQUEST_FILES,
    SALE,
    SALES_FILES,
    STOCK_FILES,
    STRING,
)
from shelfcast.sources.deliveries import load_text_files, load_workbooks
from shelfcast.sources.text_files import parse_text_files
from tests.comparing import assert_same_rows, collect_sorted_rows, run_duckdb_sql
from tests.made_up import (
    RawCell,
    make_edge_case_tables,
    make_file_rows,
    make_workbook,
    write_tables,
)

TEXT_JOBS = [
    (deliveries.ingest_sales_csv, SALES_FILES),
    (deliveries.ingest_catalog_csv, CATALOG_FILES),
    (deliveries.ingest_request_csv, REQUEST_FILES),
]
WORKBOOK_JOBS = [
    (deliveries.ingest_sales_workbooks, SALES_FILES),
    (deliveries.ingest_stock_workbooks, STOCK_FILES),
]


def cast_value(value, data_type):
    """Cast a text field or numeric cell (Decimal) to `data_type`, or return None if invalid."""
    if value is None or value == "":
        return None
    if data_type == STRING:
        return value
    if data_type == DATE:
        if isinstance(value, Decimal):
            return date(2018, 1, 1) + timedelta(days=int(value) - 43101)
        try:
            return (
                date.fromisoformat(value)
                if re.fullmatch(r"\d{4}-\d\d-\d\d", value)
                else None
            )
        except ValueError:
            return None
    if isinstance(value, str) and not re.fullmatch(r" *-?[0-9]+(\.[0-9]+)? *", value):
        return None
    number = Decimal(value)
    limit = 2 ** (31 if data_type == INT else 63)
    if data_type == DOUBLE:
        return float(number)
    return int(number) if number == int(number) and -limit <= number < limit else None


def cast_row(record, layout):
    return {
        column.name: cast_value(record.get(header), column.dataType)
        for column, header in zip(layout.schema, layout.headers, strict=True)
    }


def read_file_contents(data_dir, table_name, layout):
    files = pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()
    return [
        (file["file_id"], file["content"])
        for file in files
        if file["kind"] == layout.kind
    ]


def parse_reference_records(data_dir, layout):
    for file_id, content in read_file_contents(data_dir, "csv_files", layout):
        buffer = io.StringIO(
            content.decode(layout.encoding).removeprefix("\ufeff"), newline=""
        )
        for record in csv.DictReader(
            buffer, delimiter=layout.separator, restkey="surplus"
        ):
            if "surplus" not in record:
                yield file_id, record


def parse_reference_sheet(content):
    """Parse the first sheet into {row number: {column letters: value}}; error cells become None."""
    if not zipfile.is_zipfile(io.BytesIO(content)):
        return {1: {}}
    archive = zipfile.ZipFile(io.BytesIO(content))

    def find_elements(part, tag):
        if f"xl/{part}" not in archive.namelist():
            return []
        return minidom.parseString(archive.read(f"xl/{part}")).getElementsByTagName(tag)

    def get_text(node):
        return node.nodeValue or "".join(map(get_text, node.childNodes))

    shared_strings = [
        get_text(item) for item in find_elements("sharedStrings.xml", "si")
    ]
    parsers = {
        "": Decimal,
        "s": lambda n: shared_strings[int(n)],
        "inlineStr": str,
        "e": lambda _: None,
    }
    targets = {
        rel.getAttribute("Id"): rel.getAttribute("Target")
        for rel in find_elements("_rels/workbook.xml.rels", "Relationship")
    }
    rows = {}
    for cell in find_elements(
        targets[find_elements("workbook.xml", "sheet")[0].getAttribute("r:id")], "c"
    ):
        col_letters, row_no = re.fullmatch(
            r"([A-Z]+)(\d+)", cell.getAttribute("r")
        ).groups()
        if (value := parsers[cell.getAttribute("t")](get_text(cell))) != "":
            rows.setdefault(int(row_no), {})[col_letters] = value
    return rows


def assert_df_matches_rows(df, expected_rows):
    assert expected_rows
    assert_same_rows(
        df, pa.Table.from_pylist(expected_rows, to_arrow_schema(df.schema))
    )


@pytest.fixture
def files(spark):
    def make_files_df(kind, *contents):
        table = pa.Table.from_pylist(
            make_file_rows(kind, *contents), to_arrow_schema(DELIVERED_FILES)
        )
        return spark.createDataFrame(table)

    return make_files_df


@pytest.mark.parametrize(("job", "layout"), TEXT_JOBS)
def test_text_files_match_reference_parser(spark, medium_dir, job, layout):
    records = parse_reference_records(medium_dir, layout)
    expected = [
        {"file_id": file_id, **cast_row(record, layout)} for file_id, record in records
    ]
    assert_df_matches_rows(job(spark, medium_dir), expected)


@pytest.mark.parametrize(("job", "layout"), WORKBOOK_JOBS)
def test_workbooks_match_reference_parser(spark, medium_dir, job, layout):
    expected = []
    for file_id, content in read_file_contents(medium_dir, "workbook_files", layout):
        rows = parse_reference_sheet(content)
        header = rows.pop(1)
        for row_no, cells in rows.items():
            record = {
                header.get(col_letters): value for col_letters, value in cells.items()
            }
            expected.append(
                {"file_id": file_id, "row_no": row_no, **cast_row(record, layout)}
            )
    assert_df_matches_rows(job(spark, medium_dir), expected)


def test_type_inference_matches_reference(spark, medium_dir):
    patterns = ["", "-?[0-9]+", r"-?[0-9]+\.[0-9]+", "(?s).*"]
    expected = {}
    for _, layout in TEXT_JOBS:
        records = [record for _, record in parse_reference_records(medium_dir, layout)]
        for header in layout.headers:
            fields = [(record[header] or "").strip(" ") for record in records]
            match_counts = Counter(
                next(p for p in patterns if re.fullmatch(p, f)) for f in fields
            )
            _, n_integers, n_decimals, n_strings = counts = [
                match_counts[pattern] for pattern in patterns
            ]
            inferred = (
                "string"
                if n_strings
                else "bigint" if n_integers and not n_decimals else "double"
            )
            expected[layout.kind, header] = (*counts, inferred)
    rows = deliveries.infer_csv_types(spark, medium_dir).collect()
    assert {row[:2]: row[2:] for row in rows} == expected


def test_handles_quoting_line_endings_and_malformed_records(files, tmp_path):
    # Synthetic data with deliberately malformed records.
    text = (
        "item_id;brand_id;item_category_id;item_category\r\n"
        '0012; 7 ;3.0;"Духи; ""люкс""\r\nвторая строка"\r\n'
        "\r\n\n"
        ' 12;x;3.5;12" диск\n'
        "13;1\n"
        '"";;;\n'
        "14;1;2;name;\n"
        '15;1;2;"a;b";surplus\n'
        "#16;1;2;back\\slash\u00a0"
    )
    header_only = b"item_id;brand_id;item_category_id;item_category"
    files_df = files("catalog", text.encode("windows-1251"), header_only)
    loaded = load_text_files(files_df, CATALOG_FILES, str(tmp_path))
    assert collect_sorted_rows(loaded.accepted) == [
        (1, 1, "0012", 7, 3, 'Духи; "люкс"\r\nвторая строка'),
        (1, 2, " 12", None, None, '12" диск'),
        (1, 3, "13", 1, None, None),
        (1, 4, None, None, None, None),
        (1, 7, "#16", 1, 2, "back\\slash\u00a0"),
    ]
    assert collect_sorted_rows(loaded.quarantined) == [
        (1, 5, "more fields than the header", "14;1;2;name;"),
        (1, 6, "more fields than the header", '15;1;2;"a;b";surplus'),
    ]


def test_properly_quoted_text_round_trips(files):
    rng, contents, expected = random.Random(5), [], []

    def make_random_text():
        return "".join(rng.choices([*';;""\r\n \t,\\#a1Я', "\r\n"], k=rng.randrange(6)))

    for file_id in range(1, 41):
        records = [[make_random_text(), 1, 2, make_random_text()] for _ in range(50)]
        buffer = io.StringIO()
        quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        writer = csv.writer(buffer, delimiter=";", quoting=quoting)
        writer.writerows([CATALOG_FILES.headers, *records])
        contents.append(buffer.getvalue().encode("windows-1251"))
        expected += [
            (file_id, row_no, item_id or None, 1, 2, category or None, None, None)
            for row_no, (item_id, _, _, category) in enumerate(records, start=1)
        ]
    assert (
        collect_sorted_rows(
            parse_text_files(files("catalog", *contents), CATALOG_FILES)
        )
        == expected
    )


def test_long_fields_are_not_truncated(files):
    category = 'да; "нет"\n' * 20_000
    text = (
        ";".join(CATALOG_FILES.headers)
        + '\n1;2;3;"'
        + category.replace('"', '""')
        + '"\n'
    )
    [row] = parse_text_files(
        files("catalog", text.encode("windows-1251")), CATALOG_FILES
    ).collect()
    assert row.item_category == category


def test_large_text_file_is_parsed_in_parallel(spark, files):
    lines = [";".join(REQUEST_FILES.headers), *(f"{n};26;1;1;0" for n in range(20_000))]
    parsed_df = parse_text_files(
        files("requests", "\n".join(lines).encode()), REQUEST_FILES
    )
    partition_sizes = [
        n for _, n in parsed_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 20_000
    assert len(partition_sizes) >= min(4, spark.sparkContext.defaultParallelism)


@pytest.mark.parametrize("shared_strings", [False, True])
def test_parses_all_cell_types(files, tmp_path, shared_strings):
    # Synthetic data with deliberately invalid cells.
    error, boolean = RawCell("e", "<v>#N/A</v>"), RawCell("b", "<v>1</v>")
    formula = RawCell("str", "<f>A1</f><v>8</v>")
    rich_text = RawCell("inlineStr", "<is><r><t>1</t></r><r><t>2</t></r></is>")
    rows = {
        1: ["item_price", "comment", "date", "item_id", "Year", "year"],
        2: [RawCell("n", "<v>1.5E-3</v>"), None, 43101.75, 2**53 + 1, 2018.0, 1],
        3: [" 7.5 ", None, "2019-02-28", rich_text, 2**31],
        4: ["7,5", None, "2019-02-30", 1.5, formula],
        6: [boolean, None, "43101", RawCell("n", "<v>1E+3</v>"), error],
        7: [None, "only a remark"],
        8: ["", RawCell("n", "")],
        9: [error],
        10: [
            RawCell("n", "<v>-.5</v>"),
            None,
            None,
            RawCell("n", "<v>9.007199254740993E15</v>"),
        ],
    }
    files_df = files("sales", make_workbook(rows, shared_strings))
    accepted_df = load_workbooks(files_df, SALES_FILES, str(tmp_path)).accepted
    columns = ["row_no", "item_price", "sale_date", "item_id", "sale_year", "shop_id"]
    assert collect_sorted_rows(accepted_df.select(columns)) == [
        (2, 0.0015, date(2018, 1, 1), 2**53 + 1, 2018, None),
        (3, 7.5, date(2019, 2, 28), 12, None, None),
        (4, None, None, None, 8, None),
        (6, None, None, 1000, None, None),
        (7, None, None, None, None, None),
        (9, None, None, None, None, None),
        (10, -0.5, None, 2**53 + 1, None, None),
    ]


def test_corrupt_workbooks_are_quarantined_without_partial_loads(files, tmp_path):
    # Synthetic data: one valid workbook plus empty, truncated, non-XLSX and partly written files.
    rows = {1: ["store"], **{row_no: [row_no] for row_no in range(2, 3_000)}}
    valid_file = make_workbook(rows)
    corrupt_files = [
        b"",
        valid_file[: len(valid_file) // 2],
        b"store\n1\n",
        make_workbook(rows, cut_sheet_at=-30),
    ]
    loaded = load_workbooks(
        files("stock", valid_file, *corrupt_files), STOCK_FILES, str(tmp_path)
    )
    assert collect_sorted_rows(loaded.accepted.groupBy("file_id").count()) == [
        (1, 2_998)
    ]
    error_types = [
        (file_id, error.split(":")[0])
        for file_id, error in collect_sorted_rows(loaded.quarantined)
    ]
    assert error_types == [
        (2, "BadZipFile"),
        (3, "BadZipFile"),
        (4, "BadZipFile"),
        (5, "ParseError"),
    ]


def test_files_and_source_tables_produce_same_clean_sales(spark, awkward_dir, tmp_path):
    tables = make_edge_case_tables()

    def to_workbook(headers, rows):
        return make_workbook(dict(enumerate([headers, *rows], start=1)))

    sales = [[sale[name] for name in SALE.names] for sale in tables["shop_sales"]]
    sales = [[sale_date and sale_date.isoformat(), *rest] for sale_date, *rest in sales]
    stock = [list(row.values()) for row in tables["stock_gaps"]]
    # CSV cannot distinguish empty strings from nulls or store characters outside its code page.
    replacements = {"": None, "\U0001f484": "я", "\uff3a": "Я"}
    for row in tables["item_catalog"]:
        row["item_category"] = replacements.get(
            row["item_category"], row["item_category"]
        )
    catalog_csv = io.StringIO()
    csv.writer(catalog_csv, delimiter=";").writerows(
        [CATALOG_FILES.headers, *(row.values() for row in tables["item_catalog"])]
    )
    data_dir = write_tables(
        tmp_path / "in",
        **tables,
        workbook_files=make_file_rows(
            "sales", to_workbook(SALES_FILES.headers, sales), b""
        )
        + make_file_rows("stock", to_workbook(STOCK_FILES.headers, stock), first_id=3),
        csv_files=make_file_rows(
            "catalog", catalog_csv.getvalue().encode("windows-1251")
        ),
    )
    clean_df = build_clean_sales_from_files(spark, data_dir, str(tmp_path / "out"))
    expected = run_duckdb_sql(
        load_sql_definition("clean_sales"), data_dir
    ).drop_columns("row_id")
    assert_same_rows(clean_df.drop("file_id", "row_no"), expected)
    assert list((tmp_path / "out" / "clean_csv").glob("part-*.csv"))


def test_ingests_raw_files_from_folder(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.csv").write_text(
        "ID;date_block_num;shop_id;item_id;item_cnt_month\n1;26"
    )
    loaded_df = deliveries.ingest_folder(
        spark, str(tmp_path / "in"), "requests", str(tmp_path)
    )
    assert collect_sorted_rows(loaded_df.drop("file_id")) == [
        (1, 1, 26, None, None, None)
    ]


def test_split_file_read_matches_whole_file_read(
    spark, tmp_path, configure, as_if_large
):
    configure("spark.sql.files.maxPartitionBytes", "2000")
    # Synthetic data, including blank lines and records with too few or too many fields.
    suffixes = [';7;8;"Духи; вода"\r\n', ";x\n\n", ";1;2;3;4\n", ";;9; Крем\r\n\r\n"]
    lines = [f"{i}{suffixes[i % 4]}" for i in range(600)]
    (tmp_path / "in").mkdir()
    for name, file_lines in {
        "long.csv": lines,
        "short.csv": [*lines[:3], "last"],
    }.items():
        text = "".join([";".join(CATALOG_FILES.headers), "\n", *file_lines])
        (tmp_path / "in" / name).write_bytes(text.encode("windows-1251"))

    def ingest(output_name, **options):
        source_dir = str(tmp_path / "in")
        output_dir = str(tmp_path / output_name)
        df = deliveries.ingest_folder(
            spark, source_dir, "catalog", output_dir, **options
        )
        return collect_sorted_rows(df)

    by_line_rows = ingest("shared", by_line=True)
    assert len(by_line_rows) == 453
    assert by_line_rows == ingest("whole")


def test_empty_input_produces_no_rows(spark, empty_dir):
    assert build_clean_sales_from_files(spark, empty_dir).isEmpty()
    assert deliveries.infer_csv_types(spark, empty_dir).isEmpty()
