"""Strict parsers for manually entered text. Malformed values become null instead of raising."""

import codecs

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, DoubleType, IntegralType, StringType

# Limiting the integer part to 308 digits guarantees a finite double.
_NUMBER_PATTERN = r"\A *-?0*[0-9]{1,308}(\.[0-9]+)? *\z"
_INTEGER_PATTERN = r"\A *-?[0-9]+(\.0+)? *\z"
_ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def parse_number(text: Column) -> Column:
    """Parse a plain decimal such as ' 7.5' as a double. '7,5', '1e3' and 'NaN' become null."""
    return F.when(text.rlike(_NUMBER_PATTERN), text.try_cast("double"))


def parse_integer(text: Column, data_type: DataType | str = "bigint") -> Column:
    """Parse an integer such as '12' or '12.0'. Exact even beyond 53 bits; null on overflow."""
    integer_part = F.substring_index(text, ".", 1)
    return F.when(text.rlike(_INTEGER_PATTERN), integer_part.try_cast(data_type))


def parse_date(text: Column, pattern: str | None = None) -> Column:
    """Parse a valid date in strict yyyy-MM-dd format, or with a Spark `pattern` if given."""
    if pattern is not None:
        return F.try_to_date(text, pattern)
    return F.when(text.rlike(_ISO_DATE_PATTERN), text.try_cast("date"))


def parse_as(text: Column, data_type: DataType) -> Column:
    """Parse a string column as `data_type`."""
    match data_type:
        case StringType():
            return text
        case DateType():
            return parse_date(text)
        case IntegralType():
            return parse_integer(text, data_type)
        case DoubleType():
            return parse_number(text)
    raise TypeError(f"No text reading is defined for {data_type.simpleString()}")


def text_class(text: Column) -> Column:
    """Classify a field as 'empty', 'integer', 'decimal' or 'text', ignoring surrounding spaces."""
    return (
        F.when(text.rlike(r"\A *-?[0-9]+ *\z"), "integer")
        .when(text.rlike(r"\A *-?[0-9]+\.[0-9]+ *\z"), "decimal")
        .when(F.trim(text) != "", "text")
        .otherwise("empty")
    )


def exact_id(text: Column) -> Column:
    """Parse an ID in canonical integer form: 12 for '12', but null for '012' or ' 12'.

    Joining on the result is equivalent to comparing both IDs as strings, but lets the large side
    keep its compact numeric join key.
    """
    parsed_id = text.try_cast("bigint")
    return F.when(parsed_id.cast("string") == text, parsed_id)


def is_utf8(encoding: str) -> bool:
    return codecs.lookup(encoding).name == "utf-8"


def transcode_latin1(latin1_text: Column, encoding: str) -> Column:
    """Re-decode text that was read as ISO-8859-1 using its actual single-byte `encoding`.

    Spark only supports code pages such as Windows-1251 through a session-wide legacy config.
    """
    high_bytes = bytes(range(128, 256))
    decoded_chars = high_bytes.decode(encoding, errors="replace")
    if len(decoded_chars) != len(high_bytes):
        raise ValueError(f"{encoding} is neither UTF-8 nor a single-byte encoding")
    return F.translate(latin1_text, high_bytes.decode("iso-8859-1"), decoded_chars)


def decode_text(content: Column, encoding: str) -> Column:
    """Decode a binary column, replacing bytes that are invalid in `encoding` with U+FFFD."""
    if is_utf8(encoding):
        return F.make_valid_utf8(content.cast("string"))
    return transcode_latin1(F.decode(content, "ISO-8859-1"), encoding)
