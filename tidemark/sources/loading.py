"""Load steps shared by all providers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnull, lit, struct, when

from tidemark.functions.dates import next_start_date, within_bounds
from tidemark.functions.numbers import is_finite
from tidemark.operators.calendars import count_dates
from tidemark.operators.joins import join_summary
from tidemark.operators.windows import get_latest_rows
from tidemark.sources.connections import NO_RESPONSE, OK

# Deduplication order: among fetched rows with the same key, keep the highest by these columns.
_ARRIVAL_ORDER = ("response_id", "obs_position", "obs_value")


def high_water_marks(history: DataFrame, series_key: Sequence[str]) -> DataFrame:
    """Return each series' latest observation date as `last_date`."""
    return history.groupBy(*series_key).agg(F.max("obs_date").alias("last_date"))


def plan_full_load(entries: DataFrame) -> DataFrame:
    """Set each entry's request range to its full catalog date range."""
    return entries.withColumns(
        {"request_start": col("catalog_start"), "request_end": col("catalog_end")}
    )


def plan_incremental_load(
    entries: DataFrame,
    watermarks: DataFrame,
    entry_key: Sequence[str],
    lookback_days: int = 0,
) -> DataFrame:
    """Start each entry's request on the day after its `last_date`, minus `lookback_days`.

    An entry with several series resumes from their earliest high-water mark. An entry with
    no history starts from `catalog_start`.
    """
    min_watermarks = watermarks.groupBy(*entry_key).agg(
        F.min("last_date").alias("last_date")
    )
    start = coalesce(next_start_date("last_date", lookback_days), "catalog_start")
    return entries.join(min_watermarks, list(entry_key), "left").withColumns(
        {"request_start": start, "request_end": col("catalog_end")}
    )


def is_due() -> Column:
    """Return whether a planned request's date range is non-empty. Null bounds are open-ended."""
    return coalesce(col("request_start") <= col("request_end"), lit(True))


def get_latest_full_responses(
    responses: DataFrame, entry_key: Sequence[str]
) -> DataFrame:
    """Return the latest successful full-load response for each entry."""
    full_load_df = responses.filter(
        (col("load_kind") == "full") & (col("http_status") == OK)
    )
    return get_latest_rows(full_load_df, entry_key, "response_id", 1).drop("recency")


def merge_repeats(decoded: DataFrame, key: Sequence[str]) -> DataFrame:
    """Deduplicate to the latest value and `response_id` per key, with the row count in `copies`."""
    deduplicated_df = decoded.groupBy(*key).agg(
        F.max(struct(*_ARRIVAL_ORDER)).alias("last"), count("*").alias("copies")
    )
    return deduplicated_df.select(*key, "last.obs_value", "last.response_id", "copies")


def add_placeholder_response_id(history: DataFrame) -> DataFrame:
    """Add a sentinel `response_id` to rows imported into bronze so fetched values supersede them."""
    return history.withColumn("response_id", lit(NO_RESPONSE))


def filter_date_range(
    rows: DataFrame, plan: DataFrame, entry_key: Sequence[str]
) -> DataFrame:
    """Join `rows` to the load plan and keep those within their entry's requested date range."""
    in_range = within_bounds("obs_date", "request_start", "request_end")
    return rows.join(plan, list(entry_key)).filter(in_range)


def detect_changes(
    stored_df: DataFrame, fetched_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the new or changed keys in `fetched_df`, with `outcome` 'inserted' or 'revised'."""
    key = list(key)
    recent_df, _ = _split_at_first_new_date(stored_df, fetched_df, key)
    previous_df = recent_df.join(fetched_df, key, "left_semi").select(
        *key, col("obs_value").alias("before")
    )
    is_revised = col("obs_value") != col("before")
    outcome = when(isnull("before"), "inserted").when(is_revised, "revised")
    return (
        fetched_df.join(previous_df, key, "left")
        .select(*key, outcome.alias("outcome"))
        .dropna()
    )


def add_upsert_outcomes(
    stored_df: DataFrame, changes_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Add the `outcome` from `detect_changes` to each stored row, defaulting to 'kept'."""
    recent_df, earlier_df = _split_at_first_new_date(stored_df, changes_df, key)
    joined_df = recent_df.join(changes_df, list(key), "left")
    return joined_df.unionByName(earlier_df, allowMissingColumns=True).fillna(
        {"outcome": "kept"}
    )


def _split_at_first_new_date(
    stored_df: DataFrame, incoming_df: DataFrame, key: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split stored rows into those on or after their series' first incoming date, and the rest.

    Only the first group can match an incoming row. The last column of `key` must be the date.
    """
    *series_key, date_col = key
    min_dates_df = incoming_df.groupBy(*series_key).agg(F.min(date_col).alias("_first"))
    joined_df = join_summary(stored_df, min_dates_df, series_key, 1)
    is_recent = coalesce(col(date_col) >= col("_first"), lit(False))
    return joined_df.filter(is_recent).drop("_first"), joined_df.filter(
        ~is_recent
    ).drop("_first")


def compute_ingest_counts(
    entries: DataFrame,
    fetched_df: DataFrame,
    stored_df: DataFrame,
    entry_key: Sequence[str],
) -> DataFrame:
    """Return each entry's log identifiers, `rows_fetched` before merging and `rows_total` after."""
    key = list(entry_key)
    counts_df = (
        fetched_df.selectExpr(*key, "copies as fetched", "0L as stored")
        .union(stored_df.selectExpr(*key, "0L", "1L"))
        .groupBy(*key)
        .agg(
            F.sum("fetched").alias("rows_fetched"), F.sum("stored").alias("rows_total")
        )
    )
    return (
        entries.join(counts_df, key, "left")
        .select("log.*", "rows_fetched", "rows_total")
        .fillna(0)
    )


def reconcile_ingest_log(log_df: DataFrame, observations: DataFrame) -> DataFrame:
    """Compare each FRED series' latest logged row count with its number of stored dates."""
    key = ["panel_id", "series_id"]
    row_count = coalesce("rows_total", "rows_loaded")
    latest_count = F.max(
        when(row_count.isNotNull(), struct("ts_utc", row_count.alias("size")))
    )
    logged_counts = (
        log_df.filter(col("provider") == "FRED")
        .groupBy("panel_id", col("dataset").alias("series_id"))
        .agg(
            F.max("ts_utc").alias("last_logged_at"),
            latest_count["size"].alias("logged_rows"),
        )
    )
    masked_df = observations.withColumn(
        "obs_date", when(is_finite("obs_value"), col("obs_date"))
    )
    stored_counts = count_dates(masked_df, key, key).withColumnRenamed(
        "n_dates", "stored_rows"
    )
    count_diff = col("stored_rows") - col("logged_rows")
    status = (
        when(isnull("logged_rows"), "unlogged")
        .when(count_diff == 0, "ok")
        .when(count_diff > 0, "log_behind")
        .otherwise("rows_missing")
    )
    return (
        logged_counts.join(stored_counts, key, "full")
        .fillna({"stored_rows": 0})
        .withColumn("status", status)
    )
