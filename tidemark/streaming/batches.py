"""Read a landing directory as a stream and merge each micro-batch."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, lit, pmod, xxhash64
from pyspark.sql.streaming import StreamingQuery

from tidemark.sources.inputs import INPUT_SCHEMAS
from tidemark.sources.lake import Lake
from tidemark.sources.schemas import BUCKET, to_ddl
from tidemark.sources.tables import KeyedTable

FILES_PER_BATCH = 1000

# Compact after this many batches to limit the number of pending change sets.
BATCHES_PER_COMPACTION = 20

# Number of hash buckets used to partition a stream's history table by panel.
NUM_BUCKETS = 32


def panel_bucket() -> Column:
    """Return the hash bucket for each row's `panel_id`."""
    return pmod(xxhash64("panel_id"), lit(NUM_BUCKETS)).cast("int").alias(BUCKET)


def prune_to_panel_buckets(rows: DataFrame, panels_df: DataFrame) -> DataFrame:
    """Filter rows to the given panels' buckets, so partition pruning skips all other buckets."""
    (buckets,) = panels_df.agg(collect_set(panel_bucket())).first()
    return rows.filter(col(BUCKET).isin(buckets)).drop(BUCKET)


def read_landing_stream(
    spark: SparkSession, folder: str, table: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream the Parquet files under `folder` using the input schema for `table`."""
    options = {"maxFilesPerTrigger": files_per_batch, "recursiveFileLookup": "true"}
    return (
        spark.readStream.schema(to_ddl(INPUT_SCHEMAS[table]))
        .options(**options)
        .parquet(folder)
    )


def start_merge_stream(
    stream_df: DataFrame,
    lake: Lake,
    stream_name: str,
    merge_fn: Callable[[DataFrame, str], None],
    tables: Sequence[KeyedTable],
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that calls `merge_fn` with each micro-batch and a name stable across replays.

    `merge_fn` writes change sets to `tables`, which are compacted periodically. With an `interval`
    such as '10 minutes' the query runs indefinitely. Otherwise it processes the available data and
    stops. In both cases, a restart resumes from the checkpoint in the lake.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # The query ID distinguishes these batches from those of an earlier, discarded checkpoint.
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        merge_fn(batch_df, f"{stream_name}-{query_id}-{batch_id}")
        for table in tables:
            table.compact(BATCHES_PER_COMPACTION)

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream_df.writeStream.outputMode("update")
        .option("checkpointLocation", lake.root / f"streams/checkpoints/{stream_name}")
        .foreachBatch(process_batch)
        .trigger(**trigger)
        .start()
    )
