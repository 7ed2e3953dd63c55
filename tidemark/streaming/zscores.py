"""Track the z-score and percentile rank of the latest quote in each intraday series."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    desc,
    first,
    inline,
    max_by,
    signum,
    stddev_pop,
    struct,
    try_divide,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from tidemark.functions.numbers import finite
from tidemark.operators.history import QUOTE_KEY, keep_latest_per_key, filter_valid_rows
from tidemark.operators.rolling import WINDOW_LENGTHS
from tidemark.operators.windows import get_latest_rows
from tidemark.sources.lake import Lake
from tidemark.streaming.batches import start_merge_stream

_MAX_WINDOW_LENGTH = max(WINDOW_LENGTHS)


def score_latest_quotes(valid_df: DataFrame) -> DataFrame:
    """Return the latest quote per series in `valid_df`, with its scores and trailing `window`."""
    deduplicated_df = keep_latest_per_key(valid_df, QUOTE_KEY, "quote_id")
    latest_value = first("obs_value").over(
        Window.partitionBy("series_id").orderBy(desc("quoted_at"))
    )
    recent_df = get_latest_rows(
        deduplicated_df, ["series_id"], "quoted_at", _MAX_WINDOW_LENGTH
    ).withColumn("lead", latest_value - col("obs_value"))
    is_window_full = count("*") == _MAX_WINDOW_LENGTH
    zscore = finite(try_divide(avg("lead"), stddev_pop("lead")))
    pct_rank = (F.sum(signum("lead")) + _MAX_WINDOW_LENGTH + 1) / 2 / _MAX_WINDOW_LENGTH
    return recent_df.groupBy("series_id").agg(
        F.max("quoted_at").alias("quoted_at"),
        max_by("obs_value", "quoted_at").alias("obs_value"),
        count("*").cast("int").alias("n_window"),
        when(is_window_full, zscore).alias(f"z{_MAX_WINDOW_LENGTH}"),
        when(is_window_full, pct_rank).alias(f"pct{_MAX_WINDOW_LENGTH}"),
        collect_list(struct("quoted_at", "quote_id", "obs_value")).alias("window"),
    )


def stream_latest_scores(
    quotes_df: DataFrame, lake: Lake, interval: str | None = None
) -> StreamingQuery:
    """Start a query that updates `latest_quote_scores`.

    Evicted quotes never re-enter the trailing window, so the window is the only state needed.
    Each task trims its partition to the window length per series before the shuffle.
    """
    scores_table = lake.latest_quote_scores

    def merge_batch(batch_df: DataFrame, _: str) -> None:
        affected_df = scores_table.read_or_empty().join(
            batch_df.select("series_id").distinct(), "series_id"
        )
        window_quotes_df = affected_df.select("series_id", inline("window"))
        scores_table.add_change(
            score_latest_quotes(batch_df.unionByName(window_quotes_df))
        )

    valid_df = filter_valid_rows(quotes_df, "quoted_at")
    return start_merge_stream(
        valid_df, lake, "latest_scores", merge_batch, [scores_table], interval
    )
