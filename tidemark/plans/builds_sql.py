"""DuckDB reference queries for the `builds` jobs, defined over the input tables."""

from tidemark.plans.fragments_sql import (
    lag_difference,
    finite_or_null,
    centered_frame,
    frame_percentile_rank,
    pct_change,
    frame_zscore,
)
from tidemark.plans.providers_sql import SERIES_UNITS
from tidemark.plans.series_sql import FRED_HISTORY

_DATE_WINDOW = "WINDOW w AS (PARTITION BY panel_id ORDER BY obs_date)"


def _align_asof_query(history: str, **series: str) -> str:
    joins = "\n".join(
        f"""ASOF JOIN (SELECT * FROM history WHERE series_id = '{series_id}') {alias}
            ON dates.panel_id = {alias}.panel_id AND dates.obs_date >= {alias}.obs_date"""
        for alias, series_id in series.items()
    )
    return f"""
    WITH history AS MATERIALIZED (
        SELECT * FROM ({history}) WHERE series_id IN {tuple(series.values())})
    SELECT dates.*, {", ".join(f"{alias}.obs_value AS {alias}" for alias in series)}
    FROM (SELECT DISTINCT panel_id, obs_date FROM history) dates {joins}"""


def _net_balance_query(history: str, output_column: str) -> str:
    balances = _align_asof_query(
        history, walcl="WALCL", rrpontsyd="RRPONTSYD", wtregen="WTREGEN"
    )
    return f"""
    SELECT *, {lag_difference(output_column, 1)} AS {output_column}_d1, {lag_difference(output_column, 7)} AS {output_column}_w1 FROM (
        SELECT panel_id, obs_date, {finite_or_null("walcl")} AS walcl, {finite_or_null("rrpontsyd")} AS rrpontsyd,
               {finite_or_null("wtregen")} AS wtregen, {finite_or_null("walcl - rrpontsyd - wtregen")} AS {output_column}
        FROM ({balances})) {_DATE_WINDOW}"""


def net_liquidity_query(history: str) -> str:
    """Build the query for net liquidity in millions from the `history` subquery."""
    history_in_millions = f"""
        SELECT panel_id, series_id, obs_date, obs_value * coalesce(multiplier, 1) AS obs_value
        FROM ({history}) LEFT JOIN ({SERIES_UNITS}) USING (panel_id, series_id)"""
    return _net_balance_query(history_in_millions, "net_liquidity_usa_millions")


def aligned_assets_query(history: str) -> str:
    """Build the query for forward-filled assets in local currency and daily exchange rates."""
    asset_series = {"fed": "WALCL", "ecb": "ECBASSETSW", "boj": "JPNASSETS"}
    return _align_asof_query(
        history, **asset_series, usd_per_eur="DEXUSEU", jpy_per_usd="DEXJPUS"
    )


def _central_bank_assets_query(history: str) -> str:
    total_column = "global_cb_assets_usd_millions"
    ecb_usd = "ecb * usd_per_eur"
    boj_usd = "boj * 100 / nullif(jpy_per_usd, 0)"
    return f"""
    SELECT panel_id, obs_date, fed AS fed_usd_millions, {finite_or_null(ecb_usd)} AS ecb_usd_millions,
           {finite_or_null(boj_usd)} AS boj_usd_millions, {total_column},
           {lag_difference(total_column, 1)} AS global_cb_assets_usd_d1,
           {lag_difference(total_column, 7)} AS global_cb_assets_usd_w1, usd_per_eur, jpy_per_usd
    FROM (SELECT *, {finite_or_null(f"fed + {ecb_usd} + {boj_usd}")} AS {total_column}
          FROM ({aligned_assets_query(history)})) {_DATE_WINDOW}"""


def features_query(history: str) -> str:
    """Build the query for the feature table from the `history` subquery."""
    levels = {
        "netliq": "net_liquidity_usa_millions",
        "gcb": "global_cb_assets_usd_millions",
    }
    changes = {
        "netliq_d1": "net_liquidity_usa_millions_d1",
        "gcb_d1": "global_cb_assets_usd_d1",
    }
    windows = [
        (name, column, n)
        for n in (90, 252)
        for name, column in (levels | changes).items()
    ]
    pct_changes = (
        f"{pct_change(column, 1)} AS {name}_d1_pct, {pct_change(column, 7)} AS {name}_w1_pct"
        for name, column in levels.items()
    )
    frames = (
        f"{centered_frame(column, n)} AS {name}_{n}" for name, column, n in windows
    )
    zscores = (
        f"{frame_zscore(f'{name}_{n}')} AS {name}_z{n}" for name, _, n in windows
    )
    ranks = (
        f"{frame_percentile_rank(f'{name}_{n}')} AS {name}_pct{n}"
        for n in (90, 252)
        for name in levels
    )
    return f"""
    SELECT * EXCLUDE ({", ".join(f"{name}_{n}" for name, _, n in windows)}),
           {", ".join([*zscores, *ranks])}
    FROM (
        SELECT * EXCLUDE (walcl, rrpontsyd, wtregen,
                          fed_usd_millions, ecb_usd_millions, boj_usd_millions),
               {", ".join([*pct_changes, *frames])}
        FROM ({net_liquidity_query(history)}) JOIN ({_central_bank_assets_query(history)}) USING (panel_id, obs_date)
        {_DATE_WINDOW})"""


NET_LIQUIDITY_RAW = _net_balance_query(FRED_HISTORY, "net_liquidity_usa")
NET_LIQUIDITY = net_liquidity_query(FRED_HISTORY)
CENTRAL_BANK_ASSETS = _central_bank_assets_query(FRED_HISTORY)
FEATURES = features_query(FRED_HISTORY)
