import math
from datetime import date

import pytest
from pyspark.sql import functions as F

from shelfcast.functions import dates, numeric, parsing
from shelfcast.runtime import create_local_df


@pytest.fixture
def check(spark):
    """Return a function asserting that a column expression maps each key of `cases` to its value."""

    def assert_cases(column_fn, data_type, cases):
        input_df = create_local_df(spark, zip(cases), f"value {data_type}")
        results = [
            result for (result,) in input_df.select(column_fn(F.col("value"))).collect()
        ]
        assert dict(zip(cases, results, strict=True)) == cases

    return assert_cases


def test_parse_number_trims_spaces_and_accepts_only_plain_decimals(check):
    rejected = [
        "7,5",
        "1e3",
        "+1",
        ".5",
        "5.",
        "NaN",
        "Infinity",
        "",
        "7\n",
        "\t7",
        "7d",
    ]
    accepted = {"7": 7.0, " 07.50 ": 7.5, "-1": -1.0}
    check(
        parsing.parse_number,
        "string",
        accepted | dict.fromkeys([*rejected, "9" * 400, None]),
    )


def test_parse_integer_rejects_fractions_and_overflow(check):
    large_int = 2**53 + 1
    check(
        parsing.parse_integer,
        "string",
        {f"{large_int}.0": large_int, " -012 ": -12, str(2**63): None},
    )
    cases = {"2147483647": 2**31 - 1, "2147483648": None, "12.5": None, "12.": None}
    check(lambda text: parsing.parse_integer(text, "int"), "string", cases)


def test_parse_date_requires_valid_date_in_exact_format(check):
    rejected = [
        "2019-02-30",
        "2019-2-3",
        " 2019-02-03",
        "2019-02-03 10:00",
        "0000-01-01",
        "junk",
    ]
    cases = {"2020-02-29": date(2020, 2, 29), **dict.fromkeys(rejected)}
    check(parsing.parse_date, "string", cases)
    cases = {"31.12.2018": date(2018, 12, 31), "31.02.2018": None}
    check(lambda text: parsing.parse_date(text, "dd.MM.yyyy"), "string", cases)


def test_text_class_infers_value_type(check):
    cases = {
        None: "empty",
        "  ": "empty",
        " -3": "integer",
        "3.0": "decimal",
        "NaN": "text",
    }
    check(parsing.text_class, "string", cases)


def test_exact_id_accepts_only_canonical_integers(check):
    rejected = ["012", " 12", "12.0", "+12", "-0", "12a", "9" * 30, None]
    check(
        parsing.exact_id,
        "string",
        {"12": 12, "-3": -3, "0": 0, **dict.fromkeys(rejected)},
    )


def test_single_byte_decoding_matches_python(check):
    all_bytes = bytes(range(256))
    expected = all_bytes.decode("windows-1251", errors="replace")
    check(
        lambda raw: parsing.decode_text(raw, "windows-1251"),
        "binary",
        {all_bytes: expected},
    )


def test_invalid_utf8_bytes_are_replaced(check):
    check(
        lambda raw: parsing.decode_text(raw, "utf-8"), "binary", {b"a\xffb": "a\ufffdb"}
    )


def test_unsupported_multibyte_encodings_are_rejected(spark):
    with pytest.raises(ValueError, match="single-byte"):
        parsing.decode_text(F.col("content"), "utf-16")


def test_date_parts_use_iso_weeks_and_calendar_years(check):
    cases = {
        date(2018, 12, 31): [2018, 12, 31, 0, 1],
        date(2020, 2, 29): [2020, 2, 29, 5, 9],
    }
    check(lambda day: F.array(*dates.date_parts(day).values()), "date", cases)


def test_epoch_nanoseconds(check):
    cases = {
        date(2018, 1, 1): 1_514_764_800 * 10**9,
        date(2300, 1, 1): None,
        None: None,
    }
    check(dates.epoch_nanos, "date", cases)


def test_periods_count_months_from_january_2018(check):
    cases = {
        -1: [2017, 12],
        0: [2018, 1],
        11: [2018, 12],
        25: [2020, 2],
        None: [None, None],
    }
    check(lambda p: F.array(dates.period_year(p), dates.period_month(p)), "int", cases)
    check(dates.period_of, "date", {date(2020, 2, 29): 25, date(2017, 12, 1): -1})


def test_excel_serial_date_conversion(check):
    cases = {
        43101.0: date(2018, 1, 1),
        43101.99: date(2018, 1, 1),
        1e300: None,
        None: None,
    }
    check(dates.date_from_serial, "double", cases)


def test_clip_and_log_preserve_nulls(check):
    cases = {-1.0: 0.0, 7.5: 7.5, 25.0: 20.0, None: None}
    check(lambda value: numeric.clip(value, 0, 20), "double", cases)
    floor = pytest.approx(math.log1p(1e-6))
    cases = {-5.0: floor, 0.0: floor, 1.0: pytest.approx(math.log(2)), None: None}
    check(numeric.log_feature, "double", cases)


def test_last_bin_includes_upper_bound(check):
    cases = {0.0: 0, 0.99: 0, 1.0: 1, 29.5: 29, 30.0: 29, None: None}
    check(
        lambda value: numeric.bin_index(value, F.lit(0.0), F.lit(30.0), 30),
        "double",
        cases,
    )
    check(lambda value: numeric.bin_index(value, value, value, 30), "double", {4.0: 0})
