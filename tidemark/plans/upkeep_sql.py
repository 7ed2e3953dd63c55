"""DuckDB reference queries over the input tables for the jobs in `upkeep`."""

COMPACTED_HISTORY = """
SELECT panel_id, series_id, obs_date, arg_max(obs_value, obs_id) AS obs_value,
       max(obs_id) AS obs_id, arg_max(loaded_at, obs_id) AS loaded_at,
       count(DISTINCT obs_id) AS versions
FROM fred_observations WHERE obs_date IS NOT NULL AND isfinite(obs_value) GROUP BY ALL
"""

LOG_RECONCILIATION = """
WITH logged AS (
    SELECT panel_id, dataset AS series_id, max(ts_utc) AS last_logged_at,
           first(size ORDER BY ts_utc DESC, size DESC) FILTER (size IS NOT NULL) AS logged_rows
    FROM (SELECT *, coalesce(rows_total, rows_loaded) AS size FROM ingest_log)
    WHERE provider = 'FRED' GROUP BY ALL
), stored AS (
    SELECT panel_id, series_id, count(DISTINCT obs_date) FILTER (isfinite(obs_value)) AS n
    FROM fred_observations GROUP BY ALL
)
SELECT panel_id, series_id, last_logged_at, logged_rows, coalesce(n, 0) AS stored_rows,
       CASE WHEN logged_rows IS NULL THEN 'unlogged' WHEN logged_rows = stored_rows THEN 'ok'
            WHEN logged_rows < stored_rows THEN 'log_behind' ELSE 'rows_missing' END AS status
FROM logged FULL JOIN stored USING (panel_id, series_id)
"""
