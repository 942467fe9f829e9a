"""Unit tests for column expressions."""

from datetime import datetime
from math import inf, nan

import pytest
from pyspark.sql import functions as F

from airledger.functions import numbers, paths, text, times
from airledger.functions.flatten import flatten_json
from tests.builders import at
from tests.compare import assert_rows, sorted_rows


@pytest.fixture
def check(spark):
    """Return a helper that asserts an expression over column ``x`` maps each key of ``cases`` to its value."""

    def assert_expression(expression, cases: dict, dtype: str = "string") -> None:
        input_rows = [
            (n, None if value is None else str(value)) for n, value in enumerate(cases)
        ]
        df = spark.createDataFrame(input_rows, "n int, x string").withColumn(
            "x", F.col("x").cast(dtype)
        )
        assert_rows(
            df.select("n", expression.alias("result")), list(enumerate(cases.values()))
        )

    return assert_expression


def test_parse_number_accepts_only_decimal_literals(check):
    valid = {
        "5": 5.0,
        "5.": 5.0,
        ".5": 0.5,
        "-1E-2": -0.01,
        "+2e3": 2000.0,
        "1e999": inf,
    }
    invalid = dict.fromkeys(
        ["2d", "1f", "inf", "NaN", "", ".", "1e", "0x10", " 5", "5\n", "٥", None]
    )
    check(numbers.parse_number("x"), valid | invalid)


def test_parse_hex(check):
    check(
        numbers.parse_hex("x"),
        {
            "1f": 31,
            "0C100400": 202376192,
            "FFFFFFFF": 2**32 - 1,
            "zz": None,
            "1" * 9: None,
        },
    )


def test_fixed_decimals_rounds_exact_binary_value(check):
    cases = {
        value: f"{value:.3f}"
        for value in (1.0005, 2.0625, 0.1875, -1234567.8915, 1e15, 0.0)
    }
    check(
        numbers.fixed_decimals("x"),
        cases | {nan: "nan", None: "", -inf: "-1e999"},
        "double",
    )


def test_power_of_ten_ratio(check):
    cases = {300: 0.1, 20: 1, 0.1: 100, 0: 1, -3: 1, None: 1}
    check(numbers.power_of_ten_ratio(F.lit(20.0), F.col("x")), cases, "double")


def test_whitespace_is_limited_to_space_tab_and_line_endings(check):
    check(
        text.trim_whitespace("x"),
        {" \t a b\r\n": "a b", "\x0ba\xa0": "\x0ba\xa0", None: ""},
    )
    check(text.has_content("x"), {" \t\r\n": False, "\x0b": True, None: False})


def test_split_lines(check):
    check(
        text.split_lines("x"),
        {
            "": [],
            "\n": [""],
            "a\r\n\nb": ["a", "", "b"],
            "a\r\r\n": ["a\r"],
            "a\r": ["a\r"],
        },
    )


def test_slugify(check):
    check(text.slugify("x"), {"North Yard 2": "north_yard_2", " ÉTANG  _": "_étang"})


def test_timestamp_parsing_requires_valid_time_and_exact_format(check):
    invalid = [
        "2023-02-29T00:00:00",
        "2024-01-05T24:00:00",
        "2024-1-05T10:00:00",
        "0000-01-01T00:00:00",
        "2024-01-05",
    ]
    valid = {"2024-02-29T23:59:59": datetime(2024, 2, 29, 23, 59, 59)}
    check(times.parse_timestamp(F.col("x")), valid | dict.fromkeys(invalid))
    zoned = {
        "2024-01-05T10:00:00.5+02:30": at("07:30:00.5"),
        "2024-01-05T10:00:00.1234567Z": None,
    }
    check(times.parse_zoned_timestamp(F.col("x")), zoned)


def test_hourly_windows_are_right_closed(check):
    cases = {at("10:00:00"): at("09:00:00"), at("10:00:00.000001"): at("10:00:00")}
    check(times.right_closed_hour("x"), cases, "timestamp")


def test_round_to_minute_rounds_half_up(check):
    check(
        times.round_to_minute("x"),
        {at("10:00:29.999"): at("10:00:00"), at("10:00:30"): at("10:01:00")},
        "timestamp",
    )


def test_seconds_to_next_boundary(check):
    check(
        times.seconds_to_next_boundary("x", 5),
        {at("10:00:00"): 300, at("10:03:20"): 100},
        "timestamp",
    )


def test_day_types_classifies_weekdays_and_weekends(check):
    expected = [
        ["all", "weekdays"],
        ["all", "weekend"],
        ["all", "weekend", "sunday"],
        ["all", "weekdays"],
    ]
    check(
        times.day_types("x"),
        {at("23:59:59", day): types for day, types in enumerate(expected)},
        "timestamp",
    )


def test_interval_folders_and_keys(check):
    start = F.lit("2024-01-05 10:20:00").cast("timestamp")
    minutes = F.col("x")
    name = F.concat_ws(
        " ", times.interval_folder(start, minutes), times.interval_key(start, minutes)
    )
    check(
        name,
        {
            10: "2024/01/05 202401051020",
            120: "2024/01/05 2024010510",
            1440: "2024/01 20240105",
        },
        "int",
    )
    check(
        times.divides_day(minutes),
        {90: True, 50: False, 0: False, -60: False, None: False},
        "int",
    )


def test_encoded_file_names_are_path_safe_and_decodable(check):
    check(
        paths.encode_file_name("x"),
        {"north_yard": "north_yard", "é/a b*+": "%C3%A9%2Fa%20b%2A%2B"},
    )
    check(
        paths.encode_file_name("x").rlike("^~[0-9a-f]{40}$"),
        dict.fromkeys(["", "..", "_hidden", "x" * 300], True),
    )
    check(paths.percent_decode("x"), {"%C3%A9+a": "é+a", "100%": "100%"})


def test_flatten_json_handles_deep_nesting_and_keeps_last_duplicate_key(spark):
    nested_json = '{"k":' * 400 + "1" + "}" * 400
    duplicate_keys_json = (
        '{"a": {"b": 1}, "a_b": "x", "a": {"b": false}, "c": {"d": 1}, "c": [1, 2]}'
    )
    df = spark.createDataFrame(
        [(nested_json,), (duplicate_keys_json,), (None,)], "x string"
    )
    assert sorted_rows(df.select(F.inline(flatten_json(F.col("x"))))) == [
        ("a_b", "boolean", None, "false", None),
        ("c", "list", None, None, 2),
        ("_".join("k" * 400), "number", 1.0, None, None),
    ]
