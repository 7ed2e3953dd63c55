"""DuckDB reference queries over the input tables for the jobs in `series`."""

from tidemark.plans.fragments_sql import (
    frame_stddev,
    lag_difference,
    finite_or_null,
    centered_frame,
    first_row_per_key,
    frame_percentile_rank,
    pct_change,
    frame_zscore,
)
from tidemark.plans.providers_sql import SERIES_UNITS


def build_history_query(condition: str) -> str:
    """Build SQL for the latest valid value per series and date among rows matching `condition`."""
    valid_query = f"""SELECT * FROM fred_observations
               WHERE obs_date IS NOT NULL AND isfinite(obs_value) AND {condition}"""
    deduplicated_query = first_row_per_key(
        valid_query, "panel_id, series_id, obs_date", "obs_id DESC"
    )
    return (
        f"SELECT panel_id, series_id, obs_date, obs_value FROM ({deduplicated_query})"
    )


FRED_HISTORY = build_history_query("true")

VALUE_CHANGES = f"""
    {lag_difference("obs_value", 1)} AS change_1, {lag_difference("obs_value", 7)} AS change_7,
    {pct_change("obs_value", 1)} AS ratio_change_1, {pct_change("obs_value", 7)} AS ratio_change_7"""
VALUE_FRAMES = f"{centered_frame('obs_value', 90)} AS f90, {centered_frame('obs_value', 252)} AS f252"

_FROM_HISTORY_WITH_WINDOW = f"""FROM ({FRED_HISTORY})
    WINDOW w AS (PARTITION BY panel_id, series_id ORDER BY obs_date)"""

VALUES_IN_MILLIONS = f"""
SELECT panel_id, series_id, obs_date,
       {finite_or_null("obs_value * coalesce(u.multiplier, 1)")} AS value_millions,
       coalesce(u.multiplier, 1) AS multiplier, coalesce(u.unrecognized, false) AS unrecognized
FROM ({FRED_HISTORY}) LEFT JOIN ({SERIES_UNITS}) u USING (panel_id, series_id)
"""

ALIGNED_SERIES = f"""
WITH history AS ({FRED_HISTORY}), grid AS (
    SELECT * FROM (SELECT DISTINCT panel_id, series_id FROM history)
    JOIN (SELECT DISTINCT panel_id, obs_date FROM history) USING (panel_id)
)
SELECT g.panel_id, g.series_id, g.obs_date, h.obs_value, (g.obs_date - h.obs_date)::INT AS age_days,
       bool_and(h.obs_value IS NOT NULL) OVER (PARTITION BY g.panel_id, g.obs_date) AS all_reported
FROM grid g ASOF LEFT JOIN history h
    ON g.panel_id = h.panel_id AND g.series_id = h.series_id AND g.obs_date >= h.obs_date
QUALIFY h.obs_value IS NOT NULL
"""

SERIES_CHANGES = f"SELECT *, {VALUE_CHANGES} {_FROM_HISTORY_WITH_WINDOW}"

SERIES_ZSCORES = f"""
SELECT * EXCLUDE (f90, f252),
    obs_value + list_avg(f90) AS mean90, {frame_stddev("f90")} AS std90, {frame_zscore("f90")} AS z90,
    obs_value + list_avg(f252) AS mean252, {frame_stddev("f252")} AS std252, {frame_zscore("f252")} AS z252
FROM (SELECT *, {VALUE_FRAMES} {_FROM_HISTORY_WITH_WINDOW})
"""

SERIES_PERCENTILES = f"""
SELECT * EXCLUDE (f90, f252), {frame_percentile_rank("f90")} AS pct90, {frame_percentile_rank("f252")} AS pct252
FROM (SELECT *, {VALUE_FRAMES} {_FROM_HISTORY_WITH_WINDOW})
"""
