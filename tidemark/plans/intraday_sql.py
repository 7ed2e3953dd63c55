"""DuckDB reference queries for the `intraday` jobs, defined over the input tables."""

from tidemark.plans.fragments_sql import (
    lag_difference,
    finite_or_null,
    centered_frame,
    frame_percentile_rank,
    frame_zscore,
)
from tidemark.plans.series_sql import VALUE_CHANGES, VALUE_FRAMES

QUOTES = """
SELECT series_id, quoted_at, arg_max(obs_value, quote_id) AS obs_value
FROM intraday_quotes WHERE quoted_at IS NOT NULL AND isfinite(obs_value) GROUP BY ALL
"""

_TIME_WINDOW = "WINDOW w AS (PARTITION BY series_id ORDER BY quoted_at)"

FILLED_QUOTES = f"""
SELECT i.series_id, i.quoted_at, q.obs_value AS filled_value, q.quoted_at AS filled_from
FROM (SELECT DISTINCT series_id, quoted_at FROM intraday_quotes WHERE quoted_at IS NOT NULL) i
ASOF LEFT JOIN ({QUOTES}) q ON i.series_id = q.series_id AND i.quoted_at >= q.quoted_at
"""

QUOTE_CHANGES = f"SELECT *, {VALUE_CHANGES} FROM ({QUOTES}) {_TIME_WINDOW}"

QUOTE_ZSCORES = f"""
SELECT series_id, quoted_at, obs_value, {frame_zscore("f90")} AS z90, {frame_zscore("f252")} AS z252,
       {frame_zscore("d90")} AS d1_z90, {frame_zscore("d252")} AS d1_z252
FROM (
    SELECT *, {VALUE_FRAMES}, {centered_frame("step", 90)} AS d90, {centered_frame("step", 252)} AS d252
    FROM (SELECT *, {lag_difference("obs_value", 1)} AS step FROM ({QUOTES}) {_TIME_WINDOW}) {_TIME_WINDOW})
"""

QUOTE_PERCENTILES = f"""
SELECT * EXCLUDE (f90, f252), {frame_percentile_rank("f90")} AS pct90, {frame_percentile_rank("f252")} AS pct252
FROM (SELECT *, {VALUE_FRAMES} FROM ({QUOTES}) {_TIME_WINDOW})
"""

ALIGNED_RATES = f"""
WITH quotes AS (SELECT * FROM ({QUOTES}) WHERE series_id IN ('DEXUSEU', 'DEXJPUS'))
SELECT t.quoted_at, eur.obs_value AS usd_per_eur, jpy.obs_value AS jpy_per_usd,
       {finite_or_null("eur.obs_value * jpy.obs_value")} AS jpy_per_eur
FROM (SELECT DISTINCT quoted_at FROM quotes) t
ASOF JOIN (FROM quotes WHERE series_id = 'DEXUSEU') eur ON t.quoted_at >= eur.quoted_at
ASOF JOIN (FROM quotes WHERE series_id = 'DEXJPUS') jpy ON t.quoted_at >= jpy.quoted_at
"""

EXACT_HISTORY_PERCENTILES = f"""
SELECT *, count(*) OVER (PARTITION BY series_id) AS n_quotes,
       (rank() OVER by_value + count(*) OVER by_value) / 2 / n_quotes AS history_pct
FROM ({QUOTES}) WINDOW by_value AS (PARTITION BY series_id ORDER BY obs_value)
"""
