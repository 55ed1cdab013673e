"""Tests for column expressions. All contact details are synthetic."""

from datetime import date, datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from cupel.functions import dates, inference, numbers, text, validation
from tests.made_up import NO_BREAK_SPACE, WIDE_SPACE

ZERO_WIDTH_SPACE = chr(0x200B)


@pytest.fixture
def check(spark):
    """Return a helper asserting that a column function maps each string to its expected value."""

    def assert_maps(column_fn, expected: dict) -> None:
        df = spark.createDataFrame([(value,) for value in expected], "text string")
        assert dict(df.select("text", column_fn(F.col("text"))).collect()) == expected

    return assert_maps


def test_normalize_lowercases_and_trims_only_unicode_whitespace(check):
    check(
        text.normalize,
        {
            None: "",
            text.WHITE_SPACE: "",
            f"{WIDE_SPACE}\tÉVA  Ü{NO_BREAK_SPACE}\r\n": "éva  ü",
            "ЮЛЯ ": "юля",
            f"{ZERO_WIDTH_SPACE}A": f"{ZERO_WIDTH_SPACE}a",
        },
    )


def test_parse_number_accepts_only_finite_decimals(check):
    valid = {
        "12.50": 12.5,
        "+1": 1.0,
        "-.5": -0.5,
        "6.": 6.0,
        f"{NO_BREAK_SPACE}1.25e+01\t": 12.5,
    }
    invalid = [
        None,
        "",
        " ",
        ".",
        "-",
        "1e",
        "$5",
        "1,250.00",
        "5d",
        "0x1p3",
        "NaN",
        "1 2",
        "١٢",
    ]
    infinite = ["Infinity", "1e999", "9" * 400]
    check(numbers.parse_number, {**valid, **dict.fromkeys(invalid + infinite)})


def test_parse_integer_accepts_only_64_bit_integers(check):
    valid = {"+007": 7, " -3\n": -3, str(2**63 - 1): 2**63 - 1, str(-(2**63)): -(2**63)}
    check(
        numbers.parse_integer,
        {**valid, **dict.fromkeys([None, "", "1.0", "1e3", str(2**63)])},
    )


def test_parse_moment_detects_format_per_value(check):
    day = datetime(2024, 3, 7)
    date_only = ["2024-03-07", "3/7/2024", "03/07/2024", "2024/3/7", " 20240307\t"]
    with_time = ["2024-03-07 14:05:00", "2024-03-07T14:05:00", " 2024-03-07T14:05:00Z "]
    invalid = [
        None,
        "",
        "soon",
        "2023-02-29",
        "27/11/2024",
        "2024-03-07 24:00:00",
        "2024-03-07 10:00:60",
        "2024-3-7",
        "2024-03-07Z",
        "2024-03-07T14:05:00+01:00",
        "3/7/24",
        "0000-01-01",
        "2024",
    ]
    expected_with_time = dict.fromkeys(with_time, day.replace(hour=14, minute=5))
    check(
        dates.parse_moment,
        {
            **dict.fromkeys(date_only, day),
            **expected_with_time,
            **dict.fromkeys(invalid),
        },
    )


def test_parse_moment_preserves_time_in_session_timezone_dst_gap(check):
    check(dates.parse_moment, {"2018-11-04 00:30:00": datetime(2018, 11, 4, 0, 30)})


def test_date_formats_are_configurable(check):
    expected = {"27.11.2024": datetime(2024, 11, 27), "3/7/2024": datetime(2024, 7, 3)}
    expected["20240307"] = None
    check(lambda value: dates.parse_moment(value, [dates.DAY_FIRST]), expected)


def test_leading_day_parses_date_prefix(check):
    expected = {
        "2024-03-07T02:00:00Z": date(2024, 3, 7),
        "2024-03-07 or so": date(2024, 3, 7),
    }
    check(
        dates.leading_day,
        {**expected, "": None, "2024-13-01": None, "on 2024-03-07": None},
    )


def test_period_labels(check):
    for grain, label in {
        "month": "2024-12",
        "quarter": "2024Q4",
        "year": "2024",
    }.items():
        check(
            lambda day: dates.format_period(day.cast("date"), grain),
            {"2024-12-31": label},
        )
    with pytest.raises(ValueError, match="unknown grain"):
        dates.format_period(F.col("day"), "week")


def test_batch_time_is_formatted_as_utc_in_whole_seconds(check):
    timestamp = datetime(2026, 1, 1, 2, 0, 5, 999_000, timezone(timedelta(hours=2)))
    check(
        lambda _: dates.format_batch_time(dates.timestamp_literal(timestamp)),
        {"": "2026-01-01T00:00:05Z"},
    )


def test_phone_validation(check):
    valid = [None, "", "0555010001", "555-010-0001", "+15550100001", " 5550100001\n"]
    invalid = [
        " ",
        "555010",
        "55501000011",
        "+1555-010-0001",
        "555 010 0001",
        "5550100001\nx",
    ]
    check(
        validation.is_valid_phone, {value: value in valid for value in valid + invalid}
    )


def test_email_validation(check):
    valid = [None, "", "a.b+c@mail.example.com", " A@EXAMPLE.ORG "]
    invalid = [
        "\t",
        "a@example",
        "@example.com",
        "a b@example.com",
        "é@example.com",
        "a@example.c",
    ]
    check(
        validation.is_valid_email, {value: value in valid for value in valid + invalid}
    )


def test_date_validation(check):
    valid = [None, "", "3/7/2024"]
    invalid = [" ", "x"]
    check(
        validation.is_valid_date, {value: value in valid for value in valid + invalid}
    )


def test_boolean_parsing_is_case_insensitive(check):
    expected = {"TRUE": True, " false ": False, "1": None, "yes": None, None: None}
    check(lambda value: inference.parse_as(value, "boolean"), expected)


def test_format_double_matches_python_repr(spark):
    values = [
        0.0,
        -12.0,
        12.5,
        1e7,
        12345678.5,
        1e-4,
        0.00025,
        9.9e15,
        1e16,
        -1.5e300,
        1.25e-7,
    ]
    df = spark.createDataFrame([(value,) for value in values], "value double")
    formatted_rows = df.select(numbers.format_double(df.value)).collect()
    assert [text for (text,) in formatted_rows] == list(map(repr, values))
