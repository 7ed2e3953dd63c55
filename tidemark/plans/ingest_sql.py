"""DuckDB reference queries for the `ingest` jobs, defined over the input tables."""

from tidemark.plans.fragments_sql import parse_date, first_row_per_key
from tidemark.plans.providers_sql import (
    ACCEPTED_ENTRIES,
    DECODED_FRED,
    DECODED_IMF,
    DECODED_SDMX_JSON,
    FRED_FETCH_OUTCOMES,
    FRED_REQUESTS,
    SDMX_FETCH_OUTCOMES,
    SDMX_HISTORY,
    SDMX_REQUESTS,
    UNITS_FETCH_OUTCOMES,
)
from tidemark.plans.series_sql import FRED_HISTORY

FRED_SERIES_KEY = "panel_id, series_id"
SDMX_SERIES_KEY = "entry_id, series_key"
DECODED_SDMX = f"({DECODED_SDMX_JSON}) UNION ALL ({DECODED_IMF})"


def fetched(decoded: str, requests: str, join_key: str) -> str:
    """Build a query that filters decoded rows to their request's date range."""
    return f"""
    SELECT * FROM ({decoded}) JOIN ({requests}) USING ({join_key})
    WHERE coalesce(obs_date >= request_start, true) AND coalesce(obs_date <= request_end, true)"""


def upsert_query(history: str, new_rows: str, series_key: str) -> str:
    """Build an upsert of `new_rows` into `history`, keeping the latest row per series and date."""
    combined_rows = f"({history}) UNION ALL BY NAME ({new_rows})"
    arrival_order = "response_id DESC NULLS LAST, obs_position DESC, obs_value DESC"
    latest_rows = first_row_per_key(
        combined_rows, f"{series_key}, obs_date", arrival_order
    )
    return f"SELECT {series_key}, obs_date, obs_value FROM ({latest_rows})"


def _replace_entries_query(
    history: str, new_rows: str, entry_key: str, series_key: str
) -> str:
    unchanged_rows = (
        f"SELECT * FROM ({history}) ANTI JOIN ({new_rows}) USING ({entry_key})"
    )
    return upsert_query(unchanged_rows, new_rows, series_key)


def _latest_full_responses(table: str, entry_key: str) -> str:
    return f"""SELECT {entry_key}, max(response_id) AS response_id FROM {table}
               WHERE load_kind = 'full' AND http_status = 200 GROUP BY ALL"""


def _entry_row_counts(entries: str, new_rows: str, bronze: str, entry_key: str) -> str:
    return f"""
    SELECT panel_id, provider, entry_key, dataset,
           coalesce(n_fetched, 0) AS n_fetched, coalesce(n_stored, 0) AS n_stored
    FROM ({entries})
    LEFT JOIN (SELECT {entry_key}, count(*) AS n_fetched FROM ({new_rows}) GROUP BY ALL) USING ({entry_key})
    LEFT JOIN (SELECT {entry_key}, count(*) AS n_stored FROM ({bronze}) GROUP BY ALL) USING ({entry_key})"""


FRED_ENTRIES = f"""
    SELECT *, 'FRED' AS provider, series_id AS entry_key, series_id AS dataset,
           {parse_date("start_date")} AS request_start, {parse_date("end_date")} AS request_end
    FROM fred_catalog"""
SDMX_ENTRIES = f"""
    SELECT *, entry_id::VARCHAR AS entry_key, first_day AS request_start, last_day AS request_end
    FROM ({ACCEPTED_ENTRIES})"""

_FULL_FRED = fetched(
    DECODED_FRED,
    f"FROM ({FRED_ENTRIES}) NATURAL JOIN ({_latest_full_responses('fred_responses', FRED_SERIES_KEY)})",
    f"{FRED_SERIES_KEY}, response_id",
)
_FULL_SDMX = fetched(
    DECODED_SDMX,
    f"FROM ({SDMX_ENTRIES}) NATURAL JOIN ({_latest_full_responses('sdmx_responses', 'entry_id')})",
    "entry_id, response_id",
)
_NEW_FRED = fetched(DECODED_FRED, FRED_REQUESTS, FRED_SERIES_KEY)
_NEW_SDMX = fetched(DECODED_SDMX, SDMX_REQUESTS, "entry_id")

FRED_BRONZE_AFTER_FIRST_LOAD = upsert_query(
    f"FROM ({FRED_HISTORY}) WHERE false", _FULL_FRED, FRED_SERIES_KEY
)
FRED_BRONZE_AFTER_FULL_LOAD = _replace_entries_query(
    FRED_HISTORY, _FULL_FRED, FRED_SERIES_KEY, FRED_SERIES_KEY
)
SDMX_BRONZE_AFTER_FULL_LOAD = _replace_entries_query(
    SDMX_HISTORY, _FULL_SDMX, "entry_id", SDMX_SERIES_KEY
)
FRED_BRONZE_AFTER_INCREMENT = upsert_query(FRED_HISTORY, _NEW_FRED, FRED_SERIES_KEY)
SDMX_BRONZE_AFTER_INCREMENT = upsert_query(SDMX_HISTORY, _NEW_SDMX, SDMX_SERIES_KEY)

FULL_LOAD_LOG = f"""
SELECT * RENAME (n_fetched AS rows_loaded, n_stored AS rows_stored) FROM (
    {_entry_row_counts(FRED_ENTRIES, _FULL_FRED, FRED_BRONZE_AFTER_FULL_LOAD, FRED_SERIES_KEY)}
    UNION ALL {_entry_row_counts(SDMX_ENTRIES, _FULL_SDMX, SDMX_BRONZE_AFTER_FULL_LOAD, "entry_id")})
"""

INCREMENT_LOG = f"""
SELECT panel_id, provider, entry_key, dataset, n_fetched AS rows_new,
       CASE WHEN n_fetched > 0 THEN n_stored END AS rows_total
FROM ({_entry_row_counts(FRED_ENTRIES, _NEW_FRED, FRED_BRONZE_AFTER_INCREMENT, FRED_SERIES_KEY)}
      UNION ALL {_entry_row_counts(SDMX_ENTRIES, _NEW_SDMX, SDMX_BRONZE_AFTER_INCREMENT, "entry_id")})
"""


def _checked_requests_query(
    kind: str,
    decoded: str,
    requests: str,
    history: str,
    entry_key: str,
    series_key: str,
) -> str:
    accepted_responses = (
        f"SELECT {entry_key}, response_id FROM {kind} WHERE panel_id NOT IN (FROM held)"
    )
    matched_requests = f"FROM ({requests}) NATURAL JOIN ({accepted_responses})"
    new_rows = fetched(decoded, matched_requests, f"{entry_key}, response_id")
    return f"""
    SELECT panel_id, '{kind}' AS request_kind, entry_key, succeeded,
           coalesce(n_new, 0) AS rows_new, coalesce(n_stored, 0) AS rows_stored
    FROM {kind}
    LEFT JOIN (SELECT {entry_key}, count(*) AS n_new FROM ({new_rows}) GROUP BY ALL) USING ({entry_key})
    LEFT JOIN (SELECT {entry_key}, count(*) AS n_stored FROM ({upsert_query(history, new_rows, series_key)})
               GROUP BY ALL) USING ({entry_key})"""


CHECKED_REQUESTS = f"""
WITH fred AS MATERIALIZED (SELECT *, series_id AS entry_key FROM ({FRED_FETCH_OUTCOMES})),
sdmx AS MATERIALIZED (
    SELECT panel_id, entry_id, entry_id::VARCHAR AS entry_key, succeeded, response_id
    FROM ({SDMX_FETCH_OUTCOMES}) JOIN sdmx_catalog USING (entry_id)),
units AS MATERIALIZED ({UNITS_FETCH_OUTCOMES}),
held AS (
    SELECT panel_id FROM (FROM fred UNION ALL BY NAME FROM sdmx UNION ALL BY NAME FROM units)
    WHERE NOT succeeded)
SELECT panel_id, request_kind, entry_key, succeeded, panel_id IN (FROM held) AS panel_held,
       CASE WHEN panel_id NOT IN (FROM held) THEN rows_new END AS rows_new, rows_stored
FROM ({_checked_requests_query("fred", DECODED_FRED, FRED_REQUESTS, FRED_HISTORY, FRED_SERIES_KEY, FRED_SERIES_KEY)}
      UNION ALL
      {_checked_requests_query("sdmx", DECODED_SDMX, SDMX_REQUESTS, SDMX_HISTORY, "entry_id", SDMX_SERIES_KEY)}
      UNION ALL SELECT panel_id, 'units', series_id, succeeded, NULL, NULL FROM units)
"""
