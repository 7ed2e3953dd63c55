"""Align series of different frequencies on a common calendar."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, date_sub, datediff, lead, max_by, when

from tidemark.operators.calendars import build_calendar_masks, explode_calendar_days
from tidemark.operators.history import filter_valid_rows
from tidemark.operators.joins import prepare_for_skew_join
from tidemark.operators.slices import Slices, forward_fill_across_slices
from tidemark.operators.windows import forward_fill, ordered_window
from tidemark.session import materialize


def pivot_last(
    df: DataFrame,
    group_cols: Sequence[str],
    conditions: Mapping[str, Column],
    arrival: str,
) -> DataFrame:
    """Pivot to one row per group, with the latest `obs_value` by `arrival` for each condition."""
    return df.groupBy(*group_cols).agg(
        *(
            max_by("obs_value", when(condition, col(arrival))).alias(name)
            for name, condition in conditions.items()
        )
    )


def align_outer(
    df: DataFrame,
    keys: Sequence[str],
    series: Mapping[str, str],
    order_col: str = "obs_date",
    arrival: str = "obs_id",
) -> DataFrame:
    """Pivot to one column per name in `series` and one row per key and time with any value.

    A single aggregation both deduplicates rows and replaces a chain of outer joins.
    """
    series_id = col("series_id")
    valid_df = filter_valid_rows(df.filter(series_id.isin(*series.values())), order_col)
    conditions = {name: series_id == target_id for name, target_id in series.items()}
    return pivot_last(valid_df, [*keys, order_col], conditions, arrival)


def align_asof(
    df: DataFrame,
    keys: Sequence[str],
    series: Mapping[str, str],
    order_col: str = "obs_date",
    arrival: str = "obs_id",
    slices: Slices | None = None,
) -> DataFrame:
    """Align like `align_outer`, then forward-fill each series.

    A key's rows start once all series have reported. Pass `slices` for dense series.
    """
    aligned = align_outer(df, keys, series, order_col, arrival)
    columns = list(series)
    if slices:
        filled = forward_fill_across_slices(aligned, slices, columns)
    else:
        filled = forward_fill(aligned, keys, order_col, columns)
    return filled.dropna(subset=columns)


def align_on_panel_calendar(history: DataFrame) -> DataFrame:
    """Forward-fill each series to every later date on which any series in its panel has a value.

    Adds the value's `age_days`, and `all_reported`, true once every series in the panel has begun.
    A panel may have any number of series, so its rows are never grouped into a single task.
    """
    series_key = ["panel_id", "series_id"]
    history = materialize(history, "history")
    date_bounds = F.min("obs_date").alias("first_date"), F.max("obs_date").alias(
        "last_date"
    )
    series = materialize(
        history.groupBy(*series_key).agg(*date_bounds), "series-extents"
    )
    panels = series.groupBy("panel_id").agg(
        F.max("first_date").alias("complete_from"),
        F.max("last_date").alias("calendar_end"),
    )
    panel_bounds = series.select(*series_key).join(
        prepare_for_skew_join(panels), "panel_id"
    )
    until_next = date_sub(
        lead("obs_date").over(ordered_window(series_key, "obs_date")), 1
    )
    intervals = (
        history.withColumn("until_next", until_next)
        .join(panel_bounds, series_key)
        .withColumn("valid_to", coalesce("until_next", "calendar_end"))
    )
    calendar = build_calendar_masks(history, ["panel_id"])
    day = col("day")
    return explode_calendar_days(
        intervals, "obs_date", "valid_to", calendar, ["panel_id"]
    ).select(
        *series_key,
        day.alias("obs_date"),
        "obs_value",
        datediff(day, "obs_date").alias("age_days"),
        (day >= col("complete_from")).alias("all_reported"),
    )
