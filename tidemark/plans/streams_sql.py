"""DuckDB reference queries for the output of the jobs in `streams` once all input is processed."""

from tidemark.plans.fragments_sql import frame_percentile_rank, frame_zscore
from tidemark.plans.ingest_sql import (
    DECODED_SDMX,
    FRED_SERIES_KEY,
    SDMX_SERIES_KEY,
    upsert_query,
)
from tidemark.plans.intraday_sql import QUOTES
from tidemark.plans.providers_sql import DECODED_FRED, SDMX_HISTORY
from tidemark.plans.series_sql import FRED_HISTORY

STREAMED_FRED_BRONZE = upsert_query(FRED_HISTORY, DECODED_FRED, FRED_SERIES_KEY)
STREAMED_SDMX_BRONZE = upsert_query(SDMX_HISTORY, DECODED_SDMX, SDMX_SERIES_KEY)

HIGH_WATER_MARKS = f"""
SELECT panel_id, series_id, min(obs_date) AS first_date, max(obs_date) AS last_date,
       arg_max(obs_value, obs_date) AS latest_value, max(obs_date) + 1 AS next_start
FROM ({FRED_HISTORY}) GROUP BY ALL
"""

LATEST_QUOTE_SCORES = f"""
WITH newest AS (
    SELECT series_id, max(quoted_at) AS quoted_at,
           list(obs_value ORDER BY quoted_at DESC)[:252] AS recent
    FROM ({QUOTES}) GROUP BY ALL
), framed AS (
    SELECT *, CASE WHEN len(recent) = 252
              THEN list_transform(recent, lambda x: x - recent[1]) END AS frame FROM newest
)
SELECT series_id, quoted_at, recent[1] AS obs_value, len(recent)::INT AS n_window,
       {frame_zscore("frame")} AS z252, {frame_percentile_rank("frame")} AS pct252
FROM framed
"""
