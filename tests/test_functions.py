"""Test column expressions against expected values and Python reference implementations."""

import re
import unicodedata
from datetime import UTC, date, datetime
from fractions import Fraction

from cardloom.functions.dates import parse_day, utc_day, utc_week_start
from cardloom.functions.numbers import (
    fraction_sort_key,
    parse_numeric,
    parse_whole_number,
    round_places,
    round_whole,
    whole_number,
)
from cardloom.functions.text import first_token, slug_key, token_count
from cardloom.model.eras import register_era_functions
from cardloom.session import create_report_df
from tests.comparing import records

CHARACTERS = [chr(code) for code in range(0x10000) if not 0xD800 <= code < 0xE000] + [
    "😀"
]


def assert_function_results(spark, function, data_type: str, expected: dict):
    df = create_report_df(
        spark, ({"value": value} for value in expected), f"value {data_type}"
    )
    results = records(df.select(function(df["value"]).alias("result")))
    assert dict(zip(expected, (row["result"] for row in results))) == expected


def reference_slug(name: str) -> str:
    text = re.sub("[\u0300-\u036f]", "", unicodedata.normalize("NFD", name.lower()))
    text = text.translate(str.maketrans({"æ": "ae", "œ": "oe", "ø": "o", "ß": "ss"}))
    return "-".join(re.findall("[a-z0-9]+", re.sub("(?<=[0-9]),(?=[0-9])", "", text)))


def test_slug_key_normalizes_names(spark):
    expected = {
        "+3 Rod": "3-rod",
        "Ann's Map": "ann-s-map",
        "Up, Up // Down": "up-up-down",
        "10,000 Bées": "10000-bees",
        "1,2,3, 4": "123-4",
        "Ǽrie STRAẞE": "aerie-strasse",
        "終": "",
    }
    assert_function_results(spark, slug_key, "string", expected)


def test_slug_key_matches_unicode_decomposition_for_every_character(spark):
    names = [f"a{character}b 1{character},2" for character in CHARACTERS]
    assert_function_results(
        spark, slug_key, "string", {name: reference_slug(name) for name in names}
    )


def test_tokenization_matches_python_split(spark):
    texts = ["", " ", *(f"a{character}b" for character in CHARACTERS)]
    assert_function_results(
        spark, token_count, "string", {text: len(text.split()) for text in texts}
    )
    assert_function_results(
        spark, first_token, "string", {" ab\t*c\r\n": "ab", " \n": None, None: None}
    )


def test_parse_numeric_accepts_only_finite_decimals(spark):
    valid = {"3": 3.0, "+1": 1.0, ".5": 0.5, "5.": 5.0, " -1e2 ": -100.0, None: None}
    invalid = [
        "*",
        "1+*",
        "1d",
        "1f",
        "NaN",
        "inf",
        "1e999",
        "0x1p1",
        "٣",
        ".",
        "e1",
        "1\n",
        "",
    ]
    assert_function_results(
        spark, parse_numeric, "string", valid | dict.fromkeys(invalid)
    )


def test_integer_conversion_is_exact_across_bigint_range(spark):
    expected = {
        "120.0": 120,
        "1.2e2": 120,
        "1200e-1": 120,
        "000120": 120,
        "-0.0": 0,
        "0e99999999999": 0,
        "9007199254740993": 2**53 + 1,
        "9223372036854775807.0": 2**63 - 1,
        "-9223372036854775808": -(2**63),
        "": None,
    }
    invalid = [
        "9223372036854775808",
        "1." + "0" * 40 + "1",
        "1e19",
        "1e2147483647",
        "1e-9",
        "1,2",
    ]
    assert_function_results(
        spark, parse_whole_number, "string", expected | dict.fromkeys(invalid)
    )
    doubles = {
        2.0: 2,
        -(2.0**63): -(2**63),
        2.0**63: None,
        0.5: None,
        float("inf"): None,
    }
    assert_function_results(
        spark, whole_number, "double", doubles | {float("nan"): None}
    )


def test_rounding(spark):
    assert_function_results(
        spark, round_whole, "double", {2.5: 2, 3.5: 4, 2.7: 3, -2.5: -2, None: None}
    )
    two_places = {29 / 200: 0.14, 0.125: 0.13, -0.125: -0.13, None: None}
    assert_function_results(
        spark, lambda value: round_places(value, 2), "double", two_places
    )


def test_fraction_sort_key_is_exact_beyond_double_precision(spark):
    big = 10**17
    pairs = [
        (big - 1, big),
        (big - 2, big - 1),
        (big, big),
        (1, big),
        (big // 2 + 1, big),
        (1, 2),
    ]
    df = create_report_df(
        spark, ({"a": a, "b": b} for a, b in pairs), "a bigint, b bigint"
    )
    ordered = records(df.orderBy(fraction_sort_key(df["a"], df["b"])))
    assert [(row["a"], row["b"]) for row in ordered] == sorted(
        pairs, key=lambda p: Fraction(*p)
    )


def test_parse_day_accepts_only_valid_full_iso_dates(spark):
    invalid = [
        "2023-02-29",
        "2024-2-9",
        "2024",
        "2024-02-29 ",
        "2024-02-29\n",
        "0000-01-01",
        "TBA",
    ]
    assert_function_results(
        spark,
        parse_day,
        "string",
        {"2024-02-29": date(2024, 2, 29)} | dict.fromkeys(invalid),
    )


def test_utc_day_and_week_start_ignore_session_time_zone(harsh_spark):
    sunday = datetime(2026, 1, 4, 23, 59, 59, 999999, UTC)
    monday = datetime(2026, 1, 5, tzinfo=UTC)
    assert_function_results(
        harsh_spark,
        utc_day,
        "timestamp",
        {sunday: sunday.date(), monday: monday.date()},
    )
    week_starts = {sunday: date(2025, 12, 29), monday: monday.date()}
    assert_function_results(harsh_spark, utc_week_start, "timestamp", week_starts)


def test_era_sql_functions_map_years_to_release_periods(spark):
    register_era_functions(spark)
    eras_df = spark.sql(
        """SELECT analytics_release_period_order(col), analytics_release_period(col)
        FROM explode(array(1990, 1995, 1996, 2020, 2021, NULL))"""
    )
    first = (1, "1993-1995")
    last = (7, "2021-Present")
    assert eras_df.collect() == [
        first,
        first,
        (2, "1996-2000"),
        (6, "2016-2020"),
        last,
        last,
    ]
