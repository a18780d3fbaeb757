"""Per-file workbook parsing: unzip an XLSX file and extract the cells of its first sheet.

Cells are extracted as strings and cast later in Spark. This module is pickled by value and shipped
to the executors with each task, so it imports nothing from this package.
"""

import io
import posixpath
import zipfile
import zlib
from collections.abc import Iterable, Iterator, Sequence
from decimal import Decimal, InvalidOperation
from string import ascii_uppercase
from typing import IO
from xml.etree import ElementTree

import pyarrow as pa

# Each extracted cell starts with a one-character type prefix: number, text or other.
NUMBER, TEXT, OTHER = "n", "t", "x"

ROW_SCHEMA = pa.schema(
    [
        ("file_id", pa.int64()),
        ("row_no", pa.int32()),
        ("cells", pa.list_(pa.string())),
        ("from_1904", pa.bool_()),
        ("problem", pa.string()),
    ]
)

_ROWS_PER_BATCH = 10_000
_CHUNK_BYTES = 2**14
_MAX_ROW_NO = 2**31 - 1
_MAX_EXPONENT = 400
_SINGLE_LETTER_COLUMNS = {
    letter: number for number, letter in enumerate(ascii_uppercase, start=1)
}
_CORRUPT_FILE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    ElementTree.ParseError,
    EOFError,
    LookupError,
    OSError,
    RuntimeError,
    ValueError,
)


def unpack_workbooks(
    batches: Iterable[pa.RecordBatch], headers: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Parse batches of (file_id, content) into sheet rows; a corrupt file yields one error row."""
    rows: list[tuple] = []
    for batch in batches:
        for file_id, content in zip(
            batch["file_id"].to_pylist(), batch["content"], strict=True
        ):
            try:
                rows += [
                    (file_id, *row, None)
                    for row in read_first_sheet(content.as_py(), headers)
                ]
            except _CORRUPT_FILE_ERRORS as error:
                rows.append(
                    (file_id, None, None, None, f"{type(error).__name__}: {error}")
                )
            if len(rows) >= _ROWS_PER_BATCH:
                yield pa.record_batch(list(zip(*rows, strict=True)), ROW_SCHEMA)
                rows = []
    if rows:
        yield pa.record_batch(list(zip(*rows, strict=True)), ROW_SCHEMA)


def read_first_sheet(
    content: bytes, headers: Sequence[str]
) -> Iterator[tuple[int, list[str | None], bool]]:
    """Yield (row number, cells in `headers` order, 1904 date system flag) for each non-empty row.

    The header row (row 1) is yielded last, even if empty, with any extra column names appended.
    """
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        sheet_part, strings_part, from_1904 = _find_parts(archive)
        strings = (
            [_text(item) for item in _read_xml(archive, strings_part)]
            if strings_part
            else []
        )
        positions: list[int | None] = [None] * len(headers)
        expected_headers, header_cells, row_no = (
            [TEXT + header for header in headers],
            {},
            0,
        )
        for row in _iter_rows(archive.open(sheet_part)):
            row_no = int(row.get("r", row_no + 1))
            if not 1 <= row_no <= _MAX_ROW_NO:
                raise ValueError(f"impossible row number {row_no}")
            cells = _cells(row, strings)
            if row_no == 1:
                first_positions = {
                    cell: pos for pos, cell in sorted(cells.items(), reverse=True)
                }
                positions, header_cells = (
                    list(map(first_positions.get, expected_headers)),
                    cells,
                )
            elif cells:
                yield row_no, [cells.get(pos) for pos in positions], from_1904
        extra_headers = (
            name for name in header_cells.values() if name not in expected_headers
        )
        yield 1, [*map(header_cells.get, positions), *extra_headers], from_1904


def _iter_rows(sheet: IO[bytes]) -> Iterator[ElementTree.Element]:
    """Yield a sheet's rows incrementally, retaining only the last, partially parsed row."""
    builder = ElementTree.TreeBuilder()
    document = builder.start("document", {})
    parser = ElementTree.XMLParser(target=builder)
    sheet_data = None
    while chunk := sheet.read(_CHUNK_BYTES):
        parser.feed(chunk)
        if (sheet_data := document.find("*/{*}sheetData")) is not None:
            yield from sheet_data[:-1]
            del sheet_data[:-1]
    parser.close()
    yield from () if sheet_data is None else sheet_data


def _read_xml(archive: zipfile.ZipFile, part: str) -> ElementTree.Element:
    return ElementTree.fromstring(archive.read(part))


def _find_parts(archive: zipfile.ZipFile) -> tuple[str, str | None, bool]:
    """Return the first sheet's path, the shared strings path and the 1904 date system flag.

    Sheet order cannot be inferred from part names.
    """
    parts, strings_part = {}, None
    for rel in _read_xml(archive, "xl/_rels/workbook.xml.rels"):
        part = posixpath.normpath(posixpath.join("/xl", rel.attrib["Target"])).lstrip(
            "/"
        )
        parts[rel.get("Id")] = part
        if rel.get("Type", "").endswith("/sharedStrings"):
            strings_part = part
    book = _read_xml(archive, "xl/workbook.xml")
    first_sheet = book.findall("{*}sheets/{*}sheet")[0]
    rel_ids = [value for name, value in first_sheet.items() if name.endswith("}id")]
    from_1904 = any(
        part.get("date1904") in ("1", "true") for part in book.findall("{*}workbookPr")
    )
    return parts[rel_ids[0]], strings_part, from_1904


def _text(item: ElementTree.Element) -> str:
    """Return a string item's plain text or joined rich text runs, excluding phonetic hints."""
    namespace = item.tag[: item.tag.find("}") + 1]
    elements = [item, *item.findall(namespace + "r")]
    return "".join([element.findtext(namespace + "t", "") for element in elements])


def _cells(row: ElementTree.Element, strings: list[str]) -> dict[int, str]:
    """Return a row's non-empty cells by column number, prefixed with NUMBER, TEXT or OTHER."""
    value_tag, inline_tag = (row.tag.removesuffix("row") + name for name in ("v", "is"))
    cells, pos = {}, 0
    for cell in row:
        letters = cell.get("r", "").rstrip("0123456789")
        pos = _SINGLE_LETTER_COLUMNS.get(letters) or _column_number(letters) or pos + 1
        type_prefix = OTHER
        value = cell.findtext(value_tag)
        match cell.get("t", "n"):
            case "n" if value:
                type_prefix = NUMBER
                value = _to_plain_decimal(value)
            case "s" if value:
                type_prefix, value = TEXT, strings[int(value)]
            case "inlineStr":
                type_prefix = TEXT
                value = "".join(map(_text, cell.findall(inline_tag)))
            case "str":
                type_prefix = TEXT
        if value:
            cells[pos] = type_prefix + value
    return cells


def _column_number(letters: str) -> int:
    number = 0
    for letter in letters:
        number = number * 26 + ord(letter) - ord("A") + 1
    return number


def _to_plain_decimal(number: str) -> str:
    """Expand scientific notation (e.g. 1.5E-3) without losing precision, so long IDs stay exact."""
    if number.replace(".", "", 1).isdigit() and "." not in (number[0], number[-1]):
        return number
    try:
        value = Decimal(number)
    except InvalidOperation:
        return number
    return format(value if abs(value.adjusted()) < _MAX_EXPONENT else float(value), "f")
