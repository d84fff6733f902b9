"""Tests for SQL expression helpers, on edge cases that naive Spark expressions get wrong."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from hoopline.functions import basketball, dates, json_values, numbers, probability
from hoopline.session import create_local_df
from tests.support import june_timestamp, collect_dicts


def evaluate_expression(spark, expression, cases, **columns):
    """Evaluate a SQL expression for each input in ``cases`` and return the results keyed by input."""
    rows = [case if isinstance(case, tuple) else (case,) for case in cases]
    results = collect_dicts(
        create_local_df(spark, rows, columns).selectExpr(f"{expression} AS value")
    )
    return {case: row["value"] for case, row in zip(cases, results)}


def test_seconds_remaining(spark):
    cases = {
        ("12:00", 1): 2880,
        ("0:00", 2): 1440,
        ("5:00", 4): 300,
        ("5:00", 5): 300,
        ("13:00", 1): 2940,
        ("-1:00", 4): 0,
        ("-1:00", 3): 720,
        (" 5:07 ", 4): 307,
        ("+1 : -5", 4): 55,
        ("45.2", 4): None,
        ("0:45.2", 4): None,
        ("1:02:03", 4): None,
        ("--:--", 4): None,
        ("", 4): None,
        (None, 4): None,
        ("5:00", None): None,
        ("99999999999999999999:00", 4): None,
        ("1:00", -(2**31)): None,
    }
    expression = basketball.seconds_remaining("clock", "period")
    assert (
        evaluate_expression(spark, expression, cases, clock="string", period="int")
        == cases
    )


def test_regulation_period(spark):
    cases = {3000: 1, 2880: 1, 2161: 1, 2160: 2, 721: 3, 720: 4, 0: 4, -5: 4}
    assert (
        evaluate_expression(spark, basketball.regulation_period("x"), cases, x="int")
        == cases
    )


def test_parse_instant_requires_valid_date_and_time_zone(spark):
    cases = {
        "2025-06-01T23:00Z": june_timestamp(1, 23),
        "2025-06-01T23:00:00Z": june_timestamp(1, 23),
        "2025-06-01T19:00-04:00": june_timestamp(1, 23),
        "2025-06-02 01:00:00.000007+02:00": june_timestamp(1, 23, microsecond=7),
        "2025-02-30T19:00Z": None,
        "2025-06-01T25:00Z": None,
        "2025-06-01T23:00": None,
        "2025-06-01": None,
        "2025": None,
        "TBD": None,
    }
    assert (
        evaluate_expression(spark, dates.parse_instant("x"), cases, x="string") == cases
    )


def test_parse_day_requires_strict_iso_date(spark):
    cases = {"2024-02-29": dt.date(2024, 2, 29)}
    cases |= dict.fromkeys(
        ["2025-02-29", "2025-2-3", " 2025-02-03", "2025-02-03\n", "event_ids"]
    )
    assert evaluate_expression(spark, dates.parse_day("x"), cases, x="string") == cases


def test_date_functions_ignore_session_time_zone(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "Asia/Kathmandu")
    before_epoch = dt.datetime(1969, 12, 31, 23, 59, 59, 5, tzinfo=dt.timezone.utc)
    days = {
        june_timestamp(30, 23): dt.date(2025, 6, 30),
        before_epoch: dt.date(1969, 12, 31),
    }
    assert evaluate_expression(session, dates.utc_day("x"), days, x="timestamp") == days
    months = {june_timestamp(30, 23): "June 2025", None: None}
    assert (
        evaluate_expression(
            session, dates.format_month_label("x"), months, x="timestamp"
        )
        == months
    )
    hours = {june_timestamp(3, 5, microsecond=9): june_timestamp(3, 5)}
    assert (
        evaluate_expression(session, dates.utc_hour("x"), hours, x="timestamp") == hours
    )


def test_decimal_parsers_handle_valid_and_invalid_input(spark):
    invalid = dict.fromkeys(
        ["n/a", "NaN", "Infinity", "1e999", "--", "7x", "7d", "0x1F", "1,024", ""]
    )
    decimals = {"98.0": 98.0, "1e-06": 1e-6, "-.5": -0.5, "+3.": 3.0, **invalid}
    assert (
        evaluate_expression(spark, numbers.parse_decimal("x"), decimals, x="string")
        == decimals
    )
    integers = {
        "98.0": 98,
        "-2e2": -200,
        "2147483647": 2**31 - 1,
        "2147483648": None,
        "1.5": None,
    }
    integers |= {
        "98.0000000000000001": None,
        "1e-400": None,
        "1500e-3": None,
        ".5": None,
    }
    integers |= {"0e-400": 0, "1500e-2": 15, " +1.50E1 ": 15, "-.0": 0, **invalid}
    assert (
        evaluate_expression(
            spark, numbers.parse_whole_decimal("x"), integers, x="string"
        )
        == integers
    )


def test_number_formatting(spark):
    percentages = {
        0.625: "62.5%",
        1.0: "100.0%",
        0.0625: "6.2%",
        0.1875: "18.8%",
        None: "n/a",
    }
    assert (
        evaluate_expression(spark, numbers.format_percent("x"), percentages, x="double")
        == percentages
    )
    counts = {1204.9: "1,204", 0.0: "0", None: "n/a"}
    assert (
        evaluate_expression(spark, numbers.format_count("x"), counts, x="double")
        == counts
    )
    metrics = {0.83836: "0.838", None: "n/a"}
    assert (
        evaluate_expression(spark, numbers.format_metric("x"), metrics, x="double")
        == metrics
    )


JSON_VALUES = [
    '"7"',
    '" 7 "',
    '""',
    '"0"',
    "7",
    "0",
    "7.5",
    "true",
    "null",
    "[7]",
    '{"a": 7}',
]
NULL = None


@pytest.mark.parametrize(
    ("reader", "expected"),
    [
        (
            json_values.as_text,
            ["7", " 7 ", "", "0", "7", "0", "7.5", NULL, NULL, NULL, NULL],
        ),
        (
            json_values.as_filled_text,
            ["7", " 7 ", NULL, "0", "7", NULL, "7.5", NULL, NULL, NULL, NULL],
        ),
        (
            json_values.as_identifier,
            ["7", " 7 ", NULL, "0", "7", "0", NULL, NULL, NULL, NULL, NULL],
        ),
        (json_values.as_integer, [7, 7, NULL, 0, 7, 0, NULL, NULL, NULL, NULL, NULL]),
        (
            json_values.as_boolean,
            [NULL, NULL, NULL, NULL, NULL, NULL, NULL, True, NULL, NULL, NULL],
        ),
        (
            json_values.json_type,
            [*["string"] * 4, *["number"] * 3, "boolean", "null", "array", "object"],
        ),
    ],
)
def test_json_readers_respect_types(spark, reader, expected):
    actual = evaluate_expression(
        spark, reader("parse_json(x)"), JSON_VALUES, x="string"
    )
    assert list(actual.values()) == expected


@pytest.mark.parametrize("bins", [10, 7])
def test_bins_are_closed_on_the_right(spark, bins):
    edges = [index * (1 / bins) for index in range(1, bins)]
    values = [
        0.0,
        1.0,
        *edges,
        *(math.nextafter(edge, toward) for edge in edges for toward in (0, 1)),
    ]
    cases = {value: sum(edge < value for edge in edges) for value in values}
    assert (
        evaluate_expression(spark, probability.bin_index("x", bins), cases, x="double")
        == cases
    )


def test_bin_labels(spark):
    cases = {0: "(-0.001, 0.1]", 2: "(0.2, 0.3]", 9: "(0.9, 1.0]"}
    assert (
        evaluate_expression(spark, probability.bin_label("x", 10), cases, x="int")
        == cases
    )
