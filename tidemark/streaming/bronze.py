"""Stream provider responses into the bronze tables, including late and revised values."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from tidemark.sources import fred, sdmx
from tidemark.sources.lake import Lake
from tidemark.sources.loading import merge_repeats
from tidemark.sources.tables import KeyedTable
from tidemark.streaming.batches import start_merge_stream


def _merge_responses(
    lake: Lake,
    bronze: KeyedTable,
    decode: Callable[[DataFrame], DataFrame],
    entry_key: Sequence[str],
    log_names: Sequence[str],
    responses: DataFrame,
    batch: str,
) -> None:
    """Upsert a batch into bronze, storing response IDs so late data cannot overwrite newer values.

    Existing bronze rows are not read, so the ingest log records merged row counts but no totals.
    """
    merged_df = bronze.add_change(merge_repeats(decode(responses), bronze.key))
    counts_df = (
        merged_df.groupBy(*entry_key)
        .count()
        .selectExpr(*log_names, "count as rows_new")
    )
    lake.ingest_log.append(counts_df.withColumn("file_path", lit(bronze.path)), batch)


def stream_fred_bronze(
    responses: DataFrame, lake: Lake, interval: str | None = None
) -> StreamingQuery:
    """Upsert decoded FRED observations and log per-series row counts once per batch."""
    log_exprs = [
        "panel_id",
        "'FRED' as provider",
        "series_id as dataset",
        "series_id as entry_key",
    ]
    table = lake.fred_bronze
    decode = fred.decode_observations
    merge_batch = partial(
        _merge_responses, lake, table, decode, fred.SERIES_KEY, log_exprs
    )
    return start_merge_stream(
        responses, lake, "fred_bronze", merge_batch, [table], interval
    )


def stream_sdmx_bronze(
    responses: DataFrame, lake: Lake, interval: str | None = None
) -> StreamingQuery:
    """Upsert decoded ECB, BIS and IMF observations and log row counts once per batch.

    The stream does not read the catalog, so the log identifies each dataset by its entry ID.
    """
    log_exprs = ["'SDMX' as provider", "entry_id as dataset", "entry_id as entry_key"]
    table = lake.sdmx_bronze
    decode = sdmx.decode_observations
    merge_batch = partial(
        _merge_responses, lake, table, decode, sdmx.ENTRY_KEY, log_exprs
    )
    return start_merge_stream(
        responses, lake, "sdmx_bronze", merge_batch, [table], interval
    )
