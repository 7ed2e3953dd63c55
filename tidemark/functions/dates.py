"""Date and reporting period expressions. Malformed input returns null instead of failing a job."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    current_timestamp,
    date_add,
    expr,
    last_day,
    timestamp_add,
    trim,
    unix_micros,
    when,
)

_YEAR_PATTERN = r"(?!0000)[0-9]{4}"
_DATE_PATTERN = _YEAR_PATTERN + r"-[0-9]{2}-[0-9]{2}"
_PERIOD_PATTERN = _YEAR_PATTERN + r"(-[0-9]{2}){0,2}"
_QUARTER_PATTERN = _YEAR_PATTERN + r"-Q[1-4]"
_HOUR_MINUTE_PATTERN = r"([01][0-9]|2[0-3]):[0-5][0-9]"
_UTC_OFFSET_PATTERN = rf"(Z|[+-]{_HOUR_MINUTE_PATTERN})"
_TIMESTAMP_PATTERN = (
    rf"{_DATE_PATTERN}[T ]{_HOUR_MINUTE_PATTERN}:[0-5][0-9]{_UTC_OFFSET_PATTERN}?"
)
_EPOCH = "timestamp_ntz'1970-01-01 00:00:00'"


def _is_full_match(text: Column, pattern: str) -> Column:
    return text.rlike(rf"^{pattern}\z")


def parse_day(text: Column) -> Column:
    """Parse a date in strict `YYYY-MM-DD` format."""
    return when(_is_full_match(text, _DATE_PATTERN), text.try_cast("date"))


def period_start(text: Column) -> Column:
    """Return the first day of a `YYYY`, `YYYY-MM` or `YYYY-MM-DD` period."""
    return when(_is_full_match(text, _PERIOD_PATTERN), text.try_cast("date"))


def period_end(text: Column) -> Column:
    """Return the last day of a `YYYY`, `YYYY-MM` or `YYYY-MM-DD` period."""
    start, length = period_start(text), F.length(text)
    return (
        when(length == len("YYYY"), last_day(add_months(start, 11)))
        .when(length == len("YYYY-MM"), last_day(start))
        .otherwise(start)
    )


def parse_period(text: Column) -> Column:
    """Parse a year, quarter, month or day to its start date, or a timestamp to its UTC date.

    Surrounding spaces are trimmed. Weeks and half-years are not supported and return null.
    """
    text = trim(text)
    year_start = text.substr(1, 4).try_cast("date")
    quarter = text.substr(7, 1).try_cast("int")
    local_time = text.substr(1, 19).try_cast("timestamp_ntz")
    offset = text.substr(20, 6).try_cast("interval hour to minute")
    utc_time = when(F.length(text) > 20, local_time - offset).otherwise(local_time)
    return coalesce(
        period_start(text),
        when(_is_full_match(text, _TIMESTAMP_PATTERN), utc_time.cast("date")),
        when(
            _is_full_match(text, _QUARTER_PATTERN),
            add_months(year_start, (quarter - 1) * 3),
        ),
    )


def next_start_date(last_date: Column | str, lookback_days: int = 0) -> Column:
    """Return the next incremental start date, refetching the last `lookback_days` stored days."""
    return date_add(last_date, 1 - lookback_days)


def within_bounds(date_col: str, start_col: str, end_col: str) -> Column:
    """Check whether `date_col` is within the inclusive range. A null bound means unbounded."""
    return col(date_col).between(
        coalesce(start_col, date_col), coalesce(end_col, date_col)
    )


def to_utc_ntz(timestamp: Column) -> Column:
    """Convert `timestamp` to a UTC `timestamp_ntz`."""
    return timestamp_add("MICROSECOND", unix_micros(timestamp), expr(_EPOCH))


def parse_utc_timestamp(text: Column) -> Column:
    """Parse an ISO 8601 string to a UTC `timestamp_ntz`, assuming UTC if it has no offset."""
    utc_time = to_utc_ntz(text.try_cast("timestamp"))
    return when(text.rlike(rf"{_UTC_OFFSET_PATTERN}\z"), utc_time).otherwise(
        text.try_cast("timestamp_ntz")
    )


def run_timestamp() -> Column:
    """Return the query start time in UTC."""
    return to_utc_ntz(current_timestamp())
