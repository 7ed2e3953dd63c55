"""The two liquidity measures: US net liquidity and the total assets of three central banks.

The input is raw observations, where the highest `obs_id` for a date takes precedence. `keys`
names the columns that identify each independent set of series.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from tidemark.functions.money import euros_to_usd, yen_to_usd
from tidemark.functions.numbers import finite, signed_sum
from tidemark.operators.align import align_asof
from tidemark.operators.joins import left_join_lookup
from tidemark.operators.windows import (
    DAY_LAG_ROWS,
    WEEK_LAG_ROWS,
    row_diff,
    with_changes,
)

PANEL_KEY = ("panel_id",)
NET_LIQUIDITY = "net_liquidity_usa_millions"
TOTAL_ASSETS = "global_cb_assets_usd_millions"

# FRED ids by column name. Net liquidity is the Fed's assets minus overnight reverse repos minus
# the Treasury General Account.
BALANCE_SERIES = {"walcl": "WALCL", "rrpontsyd": "RRPONTSYD", "wtregen": "WTREGEN"}
RATE_SERIES = {"usd_per_eur": "DEXUSEU", "jpy_per_usd": "DEXJPUS"}
ASSET_SERIES = {
    "fed_usd_millions": "WALCL",
    "ecb_eur_millions": "ECBASSETSW",
    "boj_yen_lots": "JPNASSETS",
    **RATE_SERIES,
}
REQUIRED_SERIES = tuple(
    dict.fromkeys([*BALANCE_SERIES.values(), *ASSET_SERIES.values()])
)


def normalize_units(
    history: DataFrame, units: DataFrame, keys: Sequence[str] = PANEL_KEY
) -> DataFrame:
    """Convert `obs_value` to `value_millions`. A series without units is left unconverted."""
    series_key = [*keys, "series_id"]
    with_multipliers = history.join(units, series_key, "left").fillna(
        {"multiplier": 1.0, "unrecognized": False}
    )
    value_millions = finite(col("obs_value") * col("multiplier")).alias(
        "value_millions"
    )
    return with_multipliers.select(
        *series_key, "obs_date", value_millions, "multiplier", "unrecognized"
    )


def with_balance_multipliers(
    aligned: DataFrame, units: DataFrame, keys: Sequence[str] = PANEL_KEY
) -> DataFrame:
    """Add `<balance>_multiplier` for the three balances.

    Joining after alignment reuses its partitioning and processes a third as many rows.
    """
    series_id = col("series_id")
    multiplier_aggs = {
        f"{name}_multiplier": F.max(when(series_id == fred_id, col("multiplier")))
        for name, fred_id in BALANCE_SERIES.items()
    }
    multipliers = (
        units.filter(series_id.isin(*BALANCE_SERIES.values()))
        .groupBy(*keys)
        .agg(*(expr.alias(name) for name, expr in multiplier_aggs.items()))
    )
    return left_join_lookup(aligned, multipliers, keys).fillna(
        1.0, list(multiplier_aggs)
    )


def net_balance() -> Column:
    """Return the net liquidity expression over the three balance columns."""
    return signed_sum(added=["walcl"], subtracted=["rrpontsyd", "wtregen"])


def _with_day_and_week_changes(
    df: DataFrame, keys: Sequence[str], column: str, prefix: str
) -> DataFrame:
    changes = {
        f"{prefix}_d1": row_diff(column, DAY_LAG_ROWS),
        f"{prefix}_w1": row_diff(column, WEEK_LAG_ROWS),
    }
    return with_changes(df, keys, "obs_date", changes)


def net_liquidity_raw(
    observations: DataFrame, keys: Sequence[str] = PANEL_KEY
) -> DataFrame:
    """Compute net liquidity and its changes without normalizing the units of the balances."""
    output_col = "net_liquidity_usa"
    balances = align_asof(observations, keys, BALANCE_SERIES)
    return _with_day_and_week_changes(
        balances.withColumn(output_col, net_balance()), keys, output_col, output_col
    )


def net_liquidity(
    observations: DataFrame, units: DataFrame, keys: Sequence[str] = PANEL_KEY
) -> DataFrame:
    """Compute net liquidity and its changes after converting every balance to millions."""
    return net_liquidity_from_aligned(
        align_asof(observations, keys, BALANCE_SERIES), units, keys
    )


def net_liquidity_from_aligned(
    aligned: DataFrame, units: DataFrame, keys: Sequence[str] = PANEL_KEY
) -> DataFrame:
    """Compute `net_liquidity` from already aligned balances, such as `net_liquidity_raw` output."""
    normalized = with_balance_multipliers(aligned, units, keys).select(
        *keys,
        "obs_date",
        *(
            finite(col(name) * col(f"{name}_multiplier")).alias(name)
            for name in BALANCE_SERIES
        ),
    )
    levels = normalized.withColumn(NET_LIQUIDITY, net_balance())
    return _with_day_and_week_changes(levels, keys, NET_LIQUIDITY, NET_LIQUIDITY)


def with_assets_in_usd(
    aligned: DataFrame, total_col: str, usd_per_eur_col: str, jpy_per_usd_col: str
) -> DataFrame:
    """Convert the aligned assets to USD using the given rate columns and sum them as `total_col`."""
    usd_cols = {
        "ecb_usd_millions": euros_to_usd("ecb_eur_millions", usd_per_eur_col),
        "boj_usd_millions": yen_to_usd("boj_yen_lots", jpy_per_usd_col),
    }
    total = signed_sum(["fed_usd_millions", *usd_cols])
    return aligned.withColumns(usd_cols).withColumn(total_col, total)


def central_bank_assets(
    observations: DataFrame, keys: Sequence[str] = PANEL_KEY
) -> DataFrame:
    """Compute Fed, ECB and Bank of Japan assets in USD, with their total and its changes.

    Assets are converted after they are forward-filled, so they move with the daily rates.
    """
    aligned = align_asof(observations, keys, ASSET_SERIES)
    usd_assets = with_assets_in_usd(aligned, TOTAL_ASSETS, *RATE_SERIES)
    return _with_day_and_week_changes(
        usd_assets, keys, TOTAL_ASSETS, "global_cb_assets_usd"
    ).select(
        *keys,
        "obs_date",
        "fed_usd_millions",
        "ecb_usd_millions",
        "boj_usd_millions",
        TOTAL_ASSETS,
        "global_cb_assets_usd_d1",
        "global_cb_assets_usd_w1",
        *RATE_SERIES,
    )
