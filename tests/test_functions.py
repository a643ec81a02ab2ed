"""Edge-case tests for column expressions and date parameters."""

import math
import random
import re
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from quayside.functions import dates, labels, numbers, text
from quayside.periods import DateWindow, parse_day
from tests.support import settings

DATE_PARSING_CASES = {
    "2024-1-5": date(2024, 1, 5),
    " 2024 - 02 - 29 ": date(2024, 2, 29),
    "2023-12-01": date(2023, 12, 1),
    "2023-13-01": date(2024, 1, 1),
    "2023-26-28": date(2025, 2, 28),
    "0-13-1": date(1, 1, 1),
    "000000000002024-001-001": date(2024, 1, 1),
    "9999-12-31": date(9999, 12, 31),
    "9999-13-01": None,
    "0-1-1": None,
    "2023-24-01": None,
    "2023-02-29": None,
    "2023-0-1": None,
    "2147483647-13-1": None,
    "99999999999999999999-1-1": None,
    "2024/01/05": None,
    "2024-01-05 10:00:00": None,
    "2024-01-05\n": None,
    "2024-01-05-1": None,
    "２０２４-01-05": None,
    "": None,
}


def generate_random_texts(tokens, most=9):
    """Generate 2,000 random strings of up to ``most`` tokens each, using a fixed seed."""
    rng = random.Random(0)
    return ["".join(rng.choices(tokens, k=rng.randint(0, most))) for _ in range(2000)]


@pytest.fixture
def check(spark):
    """Return a helper that asserts a column expression maps each key of a dict to its value."""

    def assert_mapping(expression, expected, data_type="string"):
        df = spark.createDataFrame(
            [(value,) for value in expected], f"value {data_type}"
        )
        assert (
            dict(df.select("value", expression(F.col("value"))).collect()) == expected
        )

    return assert_mapping


def test_repair_date_normalizes_date_strings(check):
    check(dates.repair_date, {**DATE_PARSING_CASES, None: None})


@pytest.mark.parametrize(("typed", "day"), DATE_PARSING_CASES.items())
def test_parse_day_follows_repair_date_rules(typed, day):
    if day is None:
        with pytest.raises(ValueError, match="is not a"):
            parse_day(typed)
    else:
        assert parse_day(typed) == day


def test_repair_date_matches_parse_day_for_all_months_and_month_ends(check):
    def parse_or_none(raw):
        try:
            return parse_day(raw)
        except ValueError:
            return None

    years = (0, 1, 1582, 1900, 2023, 2024, 9998, 9999)
    days = (0, 1, 10, 28, 29, 30, 31, 32)
    date_strings = [
        f"{year}-{month}-{day}" for year in years for month in range(39) for day in days
    ]
    check(dates.repair_date, {raw: parse_or_none(raw) for raw in date_strings})


def test_leading_date_requires_full_iso_date(check):
    day = date(2024, 12, 3)
    check(
        dates.leading_date,
        {
            "2024-12-03": day,
            "2024-12-03 25:00": day,
            "2024-12-3": None,
            "2024-02-30": None,
        },
    )


def test_iso_weeks_at_year_boundaries(check):
    days = [
        date(year, 12, 26) + timedelta(offset)
        for year in range(2019, 2027)
        for offset in range(12)
    ]
    check(
        dates.iso_week_text,
        {None: None, **{day: f"{day:%G-%V}周" for day in days}},
        "date",
    )


def test_day_text_ignores_session_time_zone(spark, check):
    year_end = datetime(2024, 12, 31, 23, 59, 59, 999999)
    skipped_local_time = datetime(2011, 12, 30, 12)
    with settings(spark, {"spark.sql.session.timeZone": "Pacific/Apia"}):
        check(
            dates.day_text,
            {year_end: "2024-12-31", skipped_local_time: "2011-12-30"},
            "timestamp_ntz",
        )
        check(dates.month_text, {year_end: "2024-12", None: None}, "timestamp_ntz")


def test_to_number_parses_only_finite_decimal_strings(check):
    valid = {"10": 10.0, " -0.5 ": -0.5, "1e-5": 1e-5, "+.5": 0.5, "5.": 5.0}
    invalid = (
        None,
        "",
        "n/a",
        "NaN",
        "Infinity",
        "1e999",
        "1d",
        "0x10",
        "\t1",
        "1\n",
        "1,5",
    )
    check(numbers.to_number, {**valid, **dict.fromkeys(invalid)})


def test_to_number_matches_python_float(check):
    def parse_finite_float(raw):
        try:
            return float(raw) if math.isfinite(float(raw)) else None
        except ValueError:
            return None

    check(
        numbers.to_number,
        {
            raw: parse_finite_float(raw)
            for raw in generate_random_texts("0199.eE+- df", most=6)
        },
    )


def test_number_or_zero_defaults_non_numeric_to_zero_and_preserves_null(check):
    check(numbers.number_or_zero, {"2": 2.0, "": 0.0, "n/a": 0.0, None: None})


def test_to_whole_number_parses_only_integral_values(check):
    check(
        numbers.to_whole_number,
        {"7": 7, "-7": -7, "7.0": 7, "7.5": None, "true": None, "9" * 30: None},
    )
    check(
        numbers.to_whole_number,
        {"1e7": 10**7, "1.5E1": 15, "1e-30": None, str(2**60 + 1): 2**60 + 1},
    )


def test_band_boundary_values(check):
    edges = {0: "low", 2: "high"}
    check(
        lambda value: labels.band(value, edges),
        {-1: None, 0: "low", 1: "low", 2: "high", None: None},
        "int",
    )
    check(
        lambda value: labels.band(value, edges, right_closed=True),
        {0: None, 2: "low", 3: "high"},
        "int",
    )


def test_unmapped_code_falls_back_to_raw_value(check):
    check(
        lambda code: labels.label_or_code(code, {1: "one"}),
        {1: "one", -9: "-9", None: None},
        "int",
    )


def test_sku_cleaning(check):
    expected = {
        "007 (old) x": "007",
        "a\u3000b\u00a0c\t": "abc",
        "a(x\r y\nb(z": "ab",
        "A（1）": "A（1）",
        "(x": "",
    }
    check(
        text.clean_sku,
        {**expected, **{sku: sku for sku in expected.values()}, None: None},
    )


def test_sku_cleaning_matches_python_reference(check):
    def clean_sku_in_python(raw):
        return "".join(
            word for line in raw.split("\n") for word in line.partition("(")[0].split()
        )

    tokens = [
        *"a0()（ \t\n\r",
        "\N{IDEOGRAPHIC SPACE}",
        "\N{NO-BREAK SPACE}",
        "\N{LINE SEPARATOR}",
    ]
    check(
        text.clean_sku,
        {raw: clean_sku_in_python(raw) for raw in generate_random_texts(tokens)},
    )


def test_extracts_chinese_characters(check):
    check(text.chinese_characters, {"shop德国-2站。": "德国站", "abc": "", None: None})


def test_parse_listing_identifier_handles_missing_and_extra_segments(check):
    check(
        lambda value: F.array(*text.parse_listing_identifier(value).values()),
        {
            "acc$list$x-B1@007": ["acc$list$x-B1", "acc", "list", "B1", "007"],
            "a@b$c$x-B1-2@d$e": ["a", "a@b", "c", "B1", "b$c$x-B1-2"],
            "$$-@": ["$$-", "", "", "", ""],
            "plain": ["plain", "plain", None, None, None],
            None: [None] * 5,
        },
    )


def test_is_whole_json_rejects_malformed_input_and_trailing_content(check):
    # The malformed inputs are synthetic.
    malformed = (
        None,
        "",
        "[1",
        "[1],",
        "[1] x",
        "[1][2]",
        "[1]}",
        "[1]]} x",
        '[1],"x":1',
        "[1],2",
        "['a']",
        "[NaN]",
    )
    check(
        text.is_whole_json,
        {" [1] ": True, '{"a": 1, "a": 2}': True, **dict.fromkeys(malformed, False)},
    )


def test_date_window_allows_empty_range_but_rejects_reversed_range():
    assert DateWindow.parse("2023-13-01", datetime(2024, 1, 1, 8)).days() == []
    with pytest.raises(ValueError, match=re.escape("before its start")):
        DateWindow.parse("2024-01-02", "2024-01-01")


def test_whole_months_excludes_end_month_but_always_includes_start_month():
    assert DateWindow.parse(
        "2024-06-15", "2024-08-05"
    ).whole_months() == DateWindow.parse("2024-06-01", "2024-08-01")
    assert DateWindow.parse(
        "2024-12-03", "2024-12-05"
    ).whole_months() == DateWindow.month("2024-12")


def test_split_by_months_covers_window_without_overlap():
    window = DateWindow.parse("2024-10-15", "2025-03-10")
    chunks = list(window.split_by_months(2))
    assert [str(chunk.end) for chunk in chunks] == [
        "2024-12-01",
        "2025-02-01",
        "2025-03-10",
    ]
    assert [day for chunk in chunks for day in chunk.days()] == window.days()
