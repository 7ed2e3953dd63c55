"""Attribution of month-over-month changes in the two liquidity measures."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lag, lead

from tidemark.functions.numbers import signed_sum
from tidemark.operators.align import align_asof
from tidemark.operators.liquidity import (
    ASSET_SERIES,
    NET_LIQUIDITY,
    PANEL_KEY,
    RATE_SERIES,
    with_assets_in_usd,
)
from tidemark.operators.windows import ordered_window, row_diff, with_changes


def get_month_end_rows(df: DataFrame, keys: Sequence[str] = PANEL_KEY) -> DataFrame:
    """Return the last row of each month for each key."""
    with_next_date = df.withColumn(
        "_next_date", lead("obs_date").over(ordered_window(keys, "obs_date"))
    )
    return with_next_date.filter("ifnull(_next_date > last_day(obs_date), true)").drop(
        "_next_date"
    )


def balance_contributions(
    net_liquidity_df: DataFrame, keys: Sequence[str] = PANEL_KEY
) -> DataFrame:
    """Return the net liquidity `change` since the previous month end, broken down by balance."""
    changes = {
        "change": row_diff(NET_LIQUIDITY, 1),
        "assets": row_diff("walcl", 1),
        "repos": row_diff("rrpontsyd", 1),
        "treasury": row_diff("wtregen", 1),
    }
    return with_changes(
        get_month_end_rows(net_liquidity_df, keys), keys, "obs_date", changes
    ).selectExpr(
        *keys,
        "obs_date",
        "change",
        "assets as from_fed_assets",
        "0 - repos as from_reverse_repos",
        "0 - treasury as from_treasury_account",
    )


def currency_contributions(
    observations: DataFrame, keys: Sequence[str] = PANEL_KEY
) -> DataFrame:
    """Decompose the `change` in total assets since the previous month end into two components.

    `from_balance_sheets` is the change at the previous month's exchange rates, and
    `from_exchange_rates` is the remainder.
    """
    month_ends = get_month_end_rows(align_asof(observations, keys, ASSET_SERIES), keys)
    usd_assets = with_assets_in_usd(month_ends, "total", *RATE_SERIES)
    window = ordered_window(keys, "obs_date")
    lag_cols = {
        f"earlier_{name}": lag(name).over(window) for name in ["total", *RATE_SERIES]
    }
    previous_rate_cols = (f"earlier_{name}" for name in RATE_SERIES)
    return with_assets_in_usd(
        usd_assets.withColumns(lag_cols), "at_earlier", *previous_rate_cols
    ).select(
        *keys,
        "obs_date",
        signed_sum(["total"], ["earlier_total"]).alias("change"),
        signed_sum(["at_earlier"], ["earlier_total"]).alias("from_balance_sheets"),
        signed_sum(["total"], ["at_earlier"]).alias("from_exchange_rates"),
    )
