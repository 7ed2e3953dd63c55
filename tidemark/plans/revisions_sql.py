"""DuckDB reference queries over the input tables for the jobs in `revisions`."""

from tidemark.plans.builds_sql import features_query
from tidemark.plans.ingest_sql import FRED_SERIES_KEY, fetched, upsert_query
from tidemark.plans.providers_sql import DECODED_FRED, FRED_REQUESTS
from tidemark.plans.series_sql import FRED_HISTORY

_LOOKBACK_REQUESTS = f"""
    SELECT * REPLACE (coalesce(last_date - 29, request_start) AS request_start)
    FROM ({FRED_REQUESTS})"""
_REVISED_HISTORY = upsert_query(
    FRED_HISTORY,
    fetched(DECODED_FRED, _LOOKBACK_REQUESTS, FRED_SERIES_KEY),
    FRED_SERIES_KEY,
)

REVISION_OUTCOMES = f"""
SELECT revised.*, CASE WHEN earlier.obs_value IS NULL THEN 'inserted'
                       WHEN earlier.obs_value <> revised.obs_value THEN 'revised'
                       ELSE 'kept' END AS outcome
FROM ({_REVISED_HISTORY}) revised LEFT JOIN ({FRED_HISTORY}) earlier USING ({FRED_SERIES_KEY}, obs_date)
"""

REVISED_FEATURES = features_query(_REVISED_HISTORY)
