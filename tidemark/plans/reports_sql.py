"""DuckDB reference queries over the input tables for the jobs in `reports`."""

from tidemark.plans.builds_sql import (
    CENTRAL_BANK_ASSETS,
    NET_LIQUIDITY,
    NET_LIQUIDITY_RAW,
    aligned_assets_query,
    net_liquidity_query,
)
from tidemark.plans.fragments_sql import lag_difference, finite_or_null
from tidemark.plans.intraday_sql import QUOTES
from tidemark.plans.series_sql import FRED_HISTORY, build_history_query

MONTHLY_MEANS = f"""
WITH months AS (
    SELECT panel_id, year(obs_date)::INT AS obs_year, month(obs_date)::INT AS obs_month,
           count(*) AS n_dates, avg(net_liquidity_usa_millions) AS mean_net_liquidity
    FROM ({NET_LIQUIDITY}) WHERE net_liquidity_usa_millions IS NOT NULL GROUP BY ALL
)
SELECT m.*, m.mean_net_liquidity - p.mean_net_liquidity AS change_from_prior_year
FROM months m LEFT JOIN months p
    ON p.panel_id = m.panel_id AND p.obs_month = m.obs_month AND p.obs_year = m.obs_year - 1
"""

_MONTH_COLUMNS = ", ".join(
    f"avg(net_liquidity_usa_millions) FILTER (month(obs_date) = {month}) AS m{month:02d}"
    for month in range(1, 13)
)

YEAR_BY_MONTH = f"""
SELECT panel_id, year(obs_date)::INT AS obs_year, {_MONTH_COLUMNS}
FROM ({NET_LIQUIDITY}) GROUP BY ALL
"""


def _latest_rows(query: str, count: int) -> str:
    return f"""
    SELECT *, (row_number() OVER (PARTITION BY panel_id ORDER BY obs_date DESC))::INT AS recency
    FROM ({query}) QUALIFY recency <= {count}"""


LATEST_NET_LIQUIDITY = _latest_rows(NET_LIQUIDITY, 10)

NUMBERED_NET_LIQUIDITY = f"""
SELECT *, row_number() OVER (PARTITION BY panel_id ORDER BY obs_date) AS row_no
FROM ({NET_LIQUIDITY})
"""


def _vintage_query(quarters_back: int) -> str:
    quarter_start = f"""(SELECT (date_trunc('quarter', max(loaded_at))
                 - INTERVAL {3 * quarters_back} MONTH)::DATE FROM fred_observations)"""
    return f"""
    SELECT {quarter_start} AS vintage_date, panel_id, obs_date, net_liquidity_usa_millions AS known_value
    FROM ({net_liquidity_query(build_history_query(f"loaded_at < {quarter_start}"))})"""


NET_LIQUIDITY_VINTAGES = f"""
SELECT known.*, net_liquidity_usa_millions AS current_value,
       {finite_or_null("net_liquidity_usa_millions - known_value")} AS revision
FROM ({" UNION ALL ".join(map(_vintage_query, range(4)))}) known
LEFT JOIN ({NET_LIQUIDITY}) USING (panel_id, obs_date)
"""

DATES_IN_ONE_CALENDAR = f"""
SELECT panel_id, obs_date, min(calendar) AS only_in FROM (
    SELECT panel_id, obs_date, 'net_liquidity' AS calendar FROM ({NET_LIQUIDITY_RAW})
    UNION ALL SELECT panel_id, obs_date, 'central_bank_assets' FROM ({CENTRAL_BANK_ASSETS})
) GROUP BY ALL HAVING count(*) = 1
"""


def _total_assets_at_rates(usd_per_eur: str, jpy_per_usd: str) -> str:
    return finite_or_null(
        f"fed + ecb * {usd_per_eur} + boj * 100 / nullif({jpy_per_usd}, 0)"
    )


def _month_end_rows(query: str) -> str:
    is_last_in_month = (
        "obs_date = max(obs_date) OVER (PARTITION BY panel_id, last_day(obs_date))"
    )
    return f"(FROM ({query}) QUALIFY {is_last_in_month}) WINDOW w AS (PARTITION BY panel_id ORDER BY obs_date)"


ASSETS_AT_CLOSE = f"""
WITH quotes AS ({QUOTES}), assets AS (
    SELECT *, (obs_date + 1)::TIMESTAMP AS midnight FROM ({aligned_assets_query(FRED_HISTORY)})
)
SELECT panel_id, obs_date, eur.obs_value AS close_usd_per_eur, jpy.obs_value AS close_jpy_per_usd,
       {_total_assets_at_rates("usd_per_eur", "jpy_per_usd")} AS assets_at_daily_rate,
       {_total_assets_at_rates("eur.obs_value", "jpy.obs_value")} AS assets_at_close
FROM assets
ASOF JOIN (FROM quotes WHERE series_id = 'DEXUSEU') eur ON midnight > eur.quoted_at
ASOF JOIN (FROM quotes WHERE series_id = 'DEXJPUS') jpy ON midnight > jpy.quoted_at
"""

INPUT_STALENESS = f"""
WITH required(series_id) AS (
    VALUES ('WALCL'), ('RRPONTSYD'), ('WTREGEN'), ('ECBASSETSW'), ('JPNASSETS'), ('DEXJPUS'),
           ('DEXUSEU')
), gaps AS (
    SELECT *, obs_date - lag(obs_date) OVER (PARTITION BY panel_id, series_id ORDER BY obs_date) gap
    FROM ({FRED_HISTORY}) JOIN required USING (series_id)
), series AS (
    SELECT panel_id, series_id, max(obs_date) AS last_date, avg(gap) AS mean_gap_days
    FROM gaps GROUP BY ALL
)
SELECT panel_id, series_id, last_date, mean_gap_days, (newest - last_date)::INT AS age_days,
       CASE WHEN last_date IS NULL THEN 'missing'
            WHEN age_days > 5 * coalesce(mean_gap_days, 1) THEN 'stale' ELSE 'current' END AS status
FROM (SELECT panel_id, (SELECT max(obs_date) FROM ({FRED_HISTORY})) AS newest,
             unnest((SELECT list(series_id) FROM required)) AS series_id
      FROM (SELECT panel_id FROM fred_observations UNION SELECT panel_id FROM fred_catalog))
LEFT JOIN series USING (panel_id, series_id)
"""

BALANCE_CONTRIBUTIONS = f"""
SELECT panel_id, obs_date, {lag_difference("net_liquidity_usa_millions", 1)} AS change,
       {lag_difference("walcl", 1)} AS from_fed_assets,
       -{lag_difference("rrpontsyd", 1)} AS from_reverse_repos,
       -{lag_difference("wtregen", 1)} AS from_treasury_account
FROM {_month_end_rows(NET_LIQUIDITY)}
"""

CURRENCY_CONTRIBUTIONS = f"""
SELECT panel_id, obs_date, {lag_difference("total", 1)} AS change,
       {finite_or_null("at_earlier_rates - lag(total) OVER w")} AS from_balance_sheets,
       {finite_or_null("total - at_earlier_rates")} AS from_exchange_rates
FROM (
    SELECT panel_id, obs_date, {_total_assets_at_rates("usd_per_eur", "jpy_per_usd")} AS total,
           {_total_assets_at_rates("lag(usd_per_eur) OVER w", "lag(jpy_per_usd) OVER w")} AS at_earlier_rates
    FROM {_month_end_rows(aligned_assets_query(FRED_HISTORY))}
) WINDOW w AS (PARTITION BY panel_id ORDER BY obs_date)
"""
