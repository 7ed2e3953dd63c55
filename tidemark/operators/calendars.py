"""Date sets encoded as bitmasks, for cheap partial aggregation before a shuffle.

Days since the Unix epoch are grouped into 64-day buckets, with one bit of a `bigint` per day.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import date_from_unix_date, expr

from tidemark.operators.joins import prepare_for_skew_join


def _date_bucket(date_col: str) -> str:
    return f"shiftright(unix_date({date_col}), 6)"


def build_calendar_masks(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build a `days` bitmask of the observed dates for each key and `period` bucket."""
    day_mask = expr("bit_or(shiftleft(1L, unix_date(obs_date) & 63)) as days")
    return df.groupBy(*keys, expr(f"{_date_bucket('obs_date')} as period")).agg(
        day_mask
    )


def count_dates(
    df: DataFrame, series_key: Sequence[str], group_keys: Sequence[str]
) -> DataFrame:
    """Sum per-series distinct date counts as `n_dates`, by `group_keys` (a subset of `series_key`)."""
    date_count = expr("ifnull(sum(bit_count(days)), 0) as n_dates")
    return build_calendar_masks(df, series_key).groupBy(*group_keys).agg(date_count)


def explode_calendar_days(
    date_ranges: DataFrame,
    start_col: str,
    end_col: str,
    calendar: DataFrame,
    keys: Sequence[str],
) -> DataFrame:
    """Explode each inclusive date range into one row per `day` in its key's calendar.

    Joining on both key and period distributes hot keys. Days are only exploded after the join.
    """
    buckets = expr(
        f"explode(sequence({_date_bucket(start_col)}, {_date_bucket(end_col)})) as period"
    )
    start_day = f"greatest(unix_date({start_col}), period * 64)"
    end_day = f"least(unix_date({end_col}), period * 64 + 63)"
    return (
        date_ranges.select("*", buckets)
        .join(prepare_for_skew_join(calendar), [*keys, "period"])
        .selectExpr("*", f"explode(sequence({start_day}, {end_day})) as day_number")
        .filter("getbit(days, day_number & 63) = 1")
        .select(*date_ranges.columns, date_from_unix_date("day_number").alias("day"))
    )
