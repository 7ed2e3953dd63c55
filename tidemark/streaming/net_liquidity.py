"""Update net liquidity incrementally as observations arrive."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from tidemark.operators.history import FRED_KEY, keep_latest_per_key, filter_valid_rows
from tidemark.operators.liquidity import BALANCE_SERIES, net_liquidity
from tidemark.operators.refresh import changed_panels, recompute_changed
from tidemark.sources.connections import NO_RESPONSE
from tidemark.sources.lake import Lake
from tidemark.sources.schemas import FRED_ARRIVALS
from tidemark.streaming.batches import (
    prune_to_panel_buckets,
    panel_bucket,
    start_merge_stream,
)


def stream_net_liquidity(
    observations_df: DataFrame,
    units: DataFrame,
    lake: Lake,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that updates the silver table to match a full rebuild after each batch.

    The three balance series are stored in a separate history table, bootstrapped from bronze if it
    exists. Panels affected by a batch are recomputed from their buckets in that table, and their
    rows are replaced from the batch's earliest date onward.
    """
    is_balance = col("series_id").isin(*BALANCE_SERIES.values())
    build_liquidity = partial(
        net_liquidity, units=lake.stage("streams/units", units.filter(is_balance))
    )
    balances_table = lake.streamed_balances
    if lake.fred_bronze.exists() and not balances_table.exists():
        bootstrap_df = (
            lake.fred_bronze.read()
            .filter(is_balance)
            .withColumn("obs_id", lit(NO_RESPONSE))
        )
        lake.net_liquidity.overwrite(build_liquidity(bootstrap_df))
        balances_table.overwrite(bootstrap_df.select("*", panel_bucket()))

    def merge_batch(batch_df: DataFrame, _: str) -> None:
        deduplicated_df = keep_latest_per_key(batch_df, FRED_KEY, "obs_id").select(
            "*", panel_bucket()
        )
        panels_df = lake.stage(
            "streams/changed_panels",
            changed_panels(balances_table.add_change(deduplicated_df)),
        )
        history_df = prune_to_panel_buckets(balances_table.versions(), panels_df)
        lake.net_liquidity.add_change(
            recompute_changed(history_df, panels_df, build_liquidity)
        )

    valid_df = filter_valid_rows(observations_df.filter(is_balance)).select(
        *FRED_ARRIVALS
    )
    tables = [balances_table, lake.net_liquidity]
    return start_merge_stream(
        valid_df, lake, "net_liquidity", merge_batch, tables, interval
    )
