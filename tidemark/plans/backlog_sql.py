"""DuckDB reference query for the `backlog` job, defined over the input tables."""

from tidemark.plans.fragments_sql import first_row_per_key
from tidemark.plans.ingest_sql import DECODED_SDMX, FRED_ENTRIES, SDMX_ENTRIES
from tidemark.plans.providers_sql import DECODED_FRED, SDMX_HISTORY
from tidemark.plans.series_sql import FRED_HISTORY

# Map FRED and SDMX entries to a common key so that a single recursive CTE handles both.
_FRED = "'f' || panel_id || ' ' || series_id"
_SDMX = "'s' || entry_id"
_ENTRY_COLUMNS = "panel_id, provider, entry_key, request_start, request_end"
_RESPONSE_COLUMNS = "response_id, load_kind, http_status, date_trunc('week', fetched_at)::DATE week_start"
_OBSERVATION_COLUMNS = "obs_date, obs_value, response_id, obs_position"
_ARRIVAL_ORDER = "response_id DESC NULLS LAST, obs_position DESC, obs_value DESC"


def _latest_values(query: str) -> str:
    latest_rows = first_row_per_key(query, "entry, series, obs_date", _ARRIVAL_ORDER)
    return f"SELECT entry, series, obs_date, obs_value FROM ({latest_rows})"


# Each iteration produces the end-of-week bronze snapshot, plus one row of counts per entry.
WEEKLY_BRONZE_TOTALS = f"""
WITH RECURSIVE entries AS MATERIALIZED (
    SELECT {_FRED} AS entry, {_ENTRY_COLUMNS} FROM ({FRED_ENTRIES})
    UNION ALL SELECT {_SDMX}, {_ENTRY_COLUMNS} FROM ({SDMX_ENTRIES})
), responses AS MATERIALIZED (
    SELECT *, dense_rank() OVER (ORDER BY week_start) AS week FROM (
        SELECT {_FRED} AS entry, {_RESPONSE_COLUMNS} FROM fred_responses
        UNION SELECT {_SDMX}, {_RESPONSE_COLUMNS} FROM sdmx_responses)
), answered AS MATERIALIZED (
    SELECT * FROM (
        SELECT {_FRED} AS entry, series_id AS series, {_OBSERVATION_COLUMNS} FROM ({DECODED_FRED})
        UNION ALL SELECT {_SDMX}, series_key, {_OBSERVATION_COLUMNS} FROM ({DECODED_SDMX}))
    JOIN (SELECT *, response_id = max(response_id) FILTER (load_kind = 'full' AND http_status = 200)
                    OVER (PARTITION BY entry, week) AS is_full
          FROM responses) USING (entry, response_id)
    JOIN entries USING (entry) WHERE coalesce(obs_date <= request_end, true)
), weeks(week, entry, series, obs_date, obs_value, rows_loaded, rows_new) AS (
    SELECT 0, *, 0::BIGINT, 0::BIGINT FROM (
        SELECT {_FRED}, series_id, obs_date, obs_value FROM ({FRED_HISTORY})
        UNION ALL SELECT {_SDMX}, series_key, obs_date, obs_value FROM ({SDMX_HISTORY})
        UNION ALL SELECT entry, NULL, NULL, NULL FROM entries)
    UNION ALL (
        WITH due AS (FROM answered WHERE week IN (SELECT week + 1 FROM weeks)),
        whole AS (FROM due WHERE is_full AND coalesce(obs_date >= request_start, true)),
        replaced AS (
            SELECT entry, series, obs_date, obs_value FROM weeks ANTI JOIN whole USING (entry)
            WHERE series IS NOT NULL UNION ALL {_latest_values("FROM whole")}),
        marks AS (
            SELECT entry, min(last_date) AS mark FROM (
                SELECT entry, max(obs_date) AS last_date FROM replaced GROUP BY entry, series)
            GROUP BY entry),
        added AS (
            SELECT due.* FROM due LEFT JOIN marks USING (entry)
            WHERE coalesce(obs_date > mark, obs_date >= request_start, true))
        SELECT week, after.* FROM (
            SELECT *, 0, 0 FROM ({_latest_values("FROM replaced UNION ALL BY NAME FROM added")})
            UNION ALL SELECT entry, NULL, NULL, NULL,
                (SELECT count(*) FROM whole WHERE whole.entry = entries.entry),
                (SELECT count(*) FROM added WHERE added.entry = entries.entry) FROM entries
        ) after, (SELECT DISTINCT week FROM responses WHERE week IN (SELECT week + 1 FROM weeks)))
)
SELECT week_start, panel_id, provider, entry_key, max(rows_loaded) AS rows_loaded,
       max(rows_new) AS rows_new, count(obs_date) AS rows_stored, max(obs_date) AS last_date,
       sum(obs_value) AS value_sum
FROM weeks JOIN (SELECT DISTINCT week, week_start FROM responses) USING (week)
JOIN entries USING (entry) GROUP BY ALL
"""
