from __future__ import annotations

import re
from datetime import date, datetime
from itertools import product
from random import Random

import pytest
from pyspark.sql.functions import array, col

from junctura.functions import dates, hours, text
from junctura.session import temporary_settings
from tests import awkward
from tests.build import make_df


def evaluate_expression(spark, schema, rows, expression) -> list:
    return (
        make_df(spark, schema, rows).select(expression).toArrow().column(0).to_pylist()
    )


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"], autouse=True)
def ansi_mode(spark, request):
    with temporary_settings(spark, {"spark.sql.ansi.enabled": request.param}):
        yield


@pytest.mark.parametrize(
    ("function", "cases"),
    [
        (
            text.digits_only,
            {"-1,024": 1024, "CAM-07": 7, "2017.0": 20170, "?": 0, None: 0},
        ),
        (text.digits_only, {str(2**63 - 1): 2**63 - 1, str(2**63): 0, "٣7": 7}),
        (
            text.to_flag,
            {" TRUE\t": True, "Yes": True, "1": True, "y": False, None: False},
        ),
        (
            text.clean_text,
            {"\x0b a b\r\n": "a b", "\xa0a": "\xa0a", "  ": "", None: "UNKNOWN"},
        ),
        (
            text.to_integer,
            {"+07": 7, "-1": -1, "1.0": None, "1\n": None, "9" * 20: None},
        ),
    ],
)
def test_text_functions_normalize_raw_values(spark, function, cases):
    rows = [(value,) for value in cases]
    assert evaluate_expression(spark, "c string", rows, function(col("c"))) == list(
        cases.values()
    )


def test_parse_time_matches_strptime(spark):
    formats_by_pattern = {
        "9999-99-99T99:99:99": "%Y-%m-%dT%H:%M:%S",
        "9999-99-99 99:99:99": "%Y-%m-%d %H:%M:%S",
        "9999-99-99": "%Y-%m-%d",
        "99/99/9999 99:99:99 AM": "%m/%d/%Y %I:%M:%S %p",
        "99/99/9999 99:99:99 PM": "%m/%d/%Y %I:%M:%S %p",
    }

    def parse_with_strptime(value):
        try:
            return datetime.strptime(
                value, formats_by_pattern[re.sub("[0-9]", "9", value or "")]
            ).isoformat()
        except (KeyError, ValueError):
            return None

    parsed = dates.parse_time(col("c"), dates.detect_time_format(col("c")))
    rows = [(value,) for value in awkward.TIME_CELLS]
    result = evaluate_expression(
        spark, "c string", rows, dates.format_iso_timestamp(parsed)
    )
    assert result == [parse_with_strptime(value) for value in awkward.TIME_CELLS]


def test_make_valid_date_matches_python_date(spark):
    def try_make_date(parts):
        try:
            return date(*parts)
        except (TypeError, ValueError):
            return None

    years = [None, -1, 0, 1, 1582, 1900, 2000, 2024, 2025, 9999, 10000, 2**31 - 1]
    rows = list(
        product(years, [None, *range(14)], [None, 0, 1, 10, 28, 29, 30, 31, 32])
    )
    result = evaluate_expression(
        spark, "y int, m int, d int", rows, dates.make_valid_date("y", "m", "d")
    )
    assert result == [try_make_date(row) for row in rows]


def test_first_and_last_hour_from_bitmask(spark):
    rng = Random(1)
    hour_sets = [[hour] for hour in range(24)] + [
        rng.sample(range(24), n) for n in range(1, 25)
    ]
    rows = [(sum(1 << hour for hour in hour_set),) for hour_set in hour_sets]
    bounds = array(hours.first_hour(col("h")), hours.last_hour(col("h")))
    assert evaluate_expression(spark, "h int", rows, bounds) == [
        [min(hour_set), max(hour_set)] for hour_set in hour_sets
    ]


def test_availability_status_lower_bounds_are_inclusive(spark):
    cases = {
        (9, 10): "EXCELLENT",
        (17, 19): "GOOD",
        (3, 4): "GOOD",
        (17, 23): "POOR",
        (12, 24): "POOR",
        (11, 23): "CRITICAL",
        (0, 24): "CRITICAL",
    }
    status = hours.availability_status(col("a"), col("e"))
    assert evaluate_expression(spark, "a int, e int", cases, status) == list(
        cases.values()
    )


def test_last_hour_label_ends_at_24(spark):
    labels = evaluate_expression(
        spark, "h int", [(7,), (23,)], hours.hour_label(col("h"))
    )
    assert labels == ["7:00-8:00", "23:00-24:00"]
