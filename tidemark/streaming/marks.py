"""Track the high-water mark of each FRED series."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct
from pyspark.sql.streaming import StreamingQuery

from tidemark.functions.dates import next_start_date
from tidemark.operators.history import filter_valid_rows
from tidemark.sources.fred import SERIES_KEY
from tidemark.sources.lake import Lake
from tidemark.streaming.batches import start_merge_stream


def stream_marks(
    observations_df: DataFrame, lake: Lake, interval: str | None = None
) -> StreamingQuery:
    """Start a query that updates `high_water_marks`. The state store holds one row per series."""
    bounds_df = (
        filter_valid_rows(observations_df)
        .groupBy(*SERIES_KEY)
        .agg(
            F.min("obs_date").alias("first_date"),
            F.max(struct("obs_date", "obs_id", "obs_value")).alias("last"),
        )
    )
    marks_df = bounds_df.withColumns(
        {
            "last_date": col("last.obs_date"),
            "latest_value": col("last.obs_value"),
            "next_start": next_start_date("last.obs_date"),
        }
    )

    def merge_batch(batch_df: DataFrame, _: str) -> None:
        lake.high_water_marks.add_change(batch_df)

    return start_merge_stream(
        marks_df, lake, "marks", merge_batch, [lake.high_water_marks], interval
    )
