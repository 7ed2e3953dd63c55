"""Streaming jobs that read an input table's Parquet files from a landing directory.

Without an `interval`, a job merges the files added since its last run, compacts its table to plain
Parquet and returns it. With an interval, such as '10 minutes', it keeps running. Stop it before
`compact_lake` or any other job writes to the same tables.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tidemark.plans.workspace import Workspace
from tidemark.sources.tables import KeyedTable
from tidemark.streaming import bronze, marks, net_liquidity, regimes, zscores
from tidemark.streaming.batches import FILES_PER_BATCH, read_landing_stream


@dataclass(frozen=True)
class Landing:
    """Landing directory, trigger and compaction settings for a streaming job.

    Compacting a table to plain Parquet rewrites it. Frequently scheduled jobs can set
    `defer_compaction` to compact only every twentieth batch, as a long-running job does.
    """

    folder: str
    interval: str | None = None
    files_per_batch: int = FILES_PER_BATCH
    defer_compaction: bool = False

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        """Read the landing directory as a stream with the schema of the input `table`."""
        return read_landing_stream(spark, self.folder, table, self.files_per_batch)

    def caught_up(self, query: StreamingQuery, table: KeyedTable) -> DataFrame:
        """Await query termination, compact the target table unless deferred and return its rows."""
        query.awaitTermination()
        if not self.defer_compaction:
            table.compact()
        return table.read_or_empty()


def stream_ingest_fred(
    spark: SparkSession, input_dir: str, lake_root: str, landing: Landing
) -> DataFrame:
    """Upsert incoming FRED responses into bronze, including late and revised values."""
    workspace = Workspace(spark, input_dir, lake_root)
    workspace.adopt_fred_history()
    responses = landing.read(spark, "fred_responses")
    query = bronze.stream_fred_bronze(responses, workspace.lake, landing.interval)
    landing.caught_up(query, workspace.lake.fred_bronze)
    return workspace.history()


def stream_ingest_sdmx(
    spark: SparkSession, input_dir: str, lake_root: str, landing: Landing
) -> DataFrame:
    """Upsert incoming ECB, BIS and IMF responses into bronze, including late and revised values."""
    workspace = Workspace(spark, input_dir, lake_root)
    workspace.adopt_sdmx_history()
    responses = landing.read(spark, "sdmx_responses")
    query = bronze.stream_sdmx_bronze(responses, workspace.lake, landing.interval)
    landing.caught_up(query, workspace.lake.sdmx_bronze)
    return workspace.sdmx_history()


def stream_high_water_marks(
    spark: SparkSession, input_dir: str, lake_root: str, landing: Landing
) -> DataFrame:
    """Track each series' latest date, latest value and next request start from incoming rows."""
    lake = Workspace(spark, input_dir, lake_root).lake
    observations = landing.read(spark, "fred_observations")
    query = marks.stream_marks(observations, lake, landing.interval)
    return landing.caught_up(query, lake.high_water_marks)


def stream_net_liquidity(
    spark: SparkSession, input_dir: str, lake_root: str, landing: Landing
) -> DataFrame:
    """Update net liquidity from incoming observations, correcting for late-arriving data."""
    workspace = Workspace(spark, input_dir, lake_root)
    observations = landing.read(spark, "fred_observations")
    units = workspace.balance_units()
    query = net_liquidity.stream_net_liquidity(
        observations, units, workspace.lake, landing.interval
    )
    return landing.caught_up(query, workspace.lake.net_liquidity)


def stream_latest_zscores(
    spark: SparkSession, input_dir: str, lake_root: str, landing: Landing
) -> DataFrame:
    """Track each intraday series' latest z-score and percentile rank over its last 252 quotes."""
    lake = Workspace(spark, input_dir, lake_root).lake
    quotes = landing.read(spark, "intraday_quotes")
    query = zscores.stream_latest_scores(quotes, lake, landing.interval)
    return landing.caught_up(query, lake.latest_quote_scores).drop("window")


def stream_current_regime(
    spark: SparkSession,
    input_dir: str,
    lake_root: str,
    landing: Landing,
    fits: str | None = None,
) -> DataFrame:
    """Track each panel's current regime from incoming features using its latest stored HMM."""
    workspace = Workspace(spark, input_dir, lake_root, fits)
    features = landing.read(spark, "regime_features")
    query = regimes.stream_current_regimes(
        features, workspace.hmm_models(), workspace.lake, landing.interval
    )
    return landing.caught_up(query, workspace.lake.current_regimes)
