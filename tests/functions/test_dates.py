"""Tests for the date functions. The malformed inputs are synthetic."""

from datetime import date, datetime

from pyspark.sql.functions import lit

from tests.support import day, evaluate_column_function
from tidemark.functions import dates


def assert_evaluates_to(spark, function, expected):
    assert evaluate_column_function(spark, function, expected) == expected


def test_parse_day_accepts_only_strict_iso_dates(spark):
    invalid = [
        "2023-02-29",
        "2024-1-5",
        "2024-01",
        " 2024-01-05",
        "2024-01-05\n",
        "",
        None,
    ]
    assert_evaluates_to(
        spark,
        dates.parse_day,
        {"2024-02-29": date(2024, 2, 29)} | dict.fromkeys(invalid),
    )


def test_parse_period_returns_period_start(spark):
    expected = {
        "2023": date(2023, 1, 1),
        " 2023-05 ": date(2023, 5, 1),
        "2023-Q1": date(2023, 1, 1),
        "2023-Q4": date(2023, 10, 1),
        "2023-05-17": date(2023, 5, 17),
    }
    assert_evaluates_to(spark, dates.parse_period, expected)


def test_parse_period_converts_timestamp_to_utc_date(spark):
    expected = {
        "2020-03-01T23:00:00-05:00": date(2020, 3, 2),
        "2020-03-01 00:15:00+00:30": date(2020, 2, 29),
        "2020-03-01T23:45:00-00:30": date(2020, 3, 2),
        "2020-03-01T23:59:59Z": date(2020, 3, 1),
        "2020-03-01T23:59:59": date(2020, 3, 1),
    }
    assert_evaluates_to(spark, dates.parse_period, expected)


def test_parse_period_returns_null_for_invalid_input(spark):
    invalid = [
        "2023-W07",
        "2023-S1",
        "2023-Q0",
        "2023-q1",
        "2023-13",
        "0000",
        "01/02/2023",
    ]
    invalid += ["2023-01-01T24:00:00", "2023-01-01T10:00", "2023-02-30T10:00:00Z"]
    invalid += ["\t2023", None]
    assert_evaluates_to(spark, dates.parse_period, dict.fromkeys(invalid))


def test_period_end_returns_last_day_of_period(spark):
    expected = {
        "2023": date(2023, 12, 31),
        "2024-02": date(2024, 2, 29),
        "2024-02-03": date(2024, 2, 3),
        "2024-Q1": None,
    }
    assert_evaluates_to(spark, dates.period_end, expected)


def test_parses_timestamps_as_utc_with_microsecond_precision(spark):
    expected = {
        "2024-03-10T02:30:00.000001+00:00": datetime(2024, 3, 10, 2, 30, 0, 1),
        "2024-03-10T03:30:00+01:00": datetime(2024, 3, 10, 2, 30),
        "2024-03-10 02:30:00": datetime(2024, 3, 10, 2, 30),
        "soon": None,
    }
    assert_evaluates_to(spark, dates.parse_utc_timestamp, expected)


def test_lookback_window_includes_last_stored_date(spark):
    start_dates = [
        dates.next_start_date(lit(day(40)), lookback) for lookback in (0, 1, 30)
    ]
    assert tuple(spark.range(1).select(*start_dates).first()) == (
        day(41),
        day(40),
        day(11),
    )
