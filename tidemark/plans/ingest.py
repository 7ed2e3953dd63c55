"""Jobs that ingest provider data into the bronze layer.

A new lake is bootstrapped from the history and log in the input tables. To resume a failed load,
rerun the same job; no rows or log entries are lost or duplicated.
After every load, bronze is plain Parquet containing only the current rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tidemark.plans.downloads import REQUEST_KEY
from tidemark.plans.feeds import Feed, all_feeds, fred_feed, sdmx_feed
from tidemark.plans.loads import Load
from tidemark.plans.runs import Run
from tidemark.plans.workspace import Workspace
from tidemark.sources.connections import Connection, LiveProviders, ReplayConnection


def _load(workspace: Workspace, job: str, feeds: Sequence[Feed], **options) -> Load:
    load = Load(workspace, feeds, Run(workspace.lake, job), **options)
    load.run.complete(load.steps())
    return load


def ingest_full(
    spark: SparkSession,
    input_dir: str,
    lake_root: str | None = None,
    connection: Connection | None = None,
) -> DataFrame:
    """Load the full history of every FRED and SDMX catalog entry and return the run log."""
    workspace = Workspace(spark, input_dir, lake_root)
    return _load(
        workspace, "full", all_feeds(workspace), full=True, connection=connection
    ).summary()


def ingest_full_fred(
    spark: SparkSession, input_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Overwrite each FRED series with its latest full response and return the bronze table.

    A series with a missing or empty response retains its existing history.
    """
    workspace = Workspace(spark, input_dir, lake_root)
    _load(workspace, "full_fred", [fred_feed(workspace)], full=True)
    return workspace.history()


def ingest_full_sdmx(
    spark: SparkSession, input_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Overwrite all series of each SDMX entry with its latest full response.

    Returns the bronze table.
    """
    workspace = Workspace(spark, input_dir, lake_root)
    _load(workspace, "full_sdmx", [sdmx_feed(workspace)], full=True)
    return workspace.sdmx_history()


def ingest_incremental(
    spark: SparkSession, input_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Incrementally load every FRED and SDMX catalog entry and return the run log."""
    workspace = Workspace(spark, input_dir, lake_root)
    return _load(workspace, "incremental", all_feeds(workspace)).summary()


def ingest_incremental_fred(
    spark: SparkSession, input_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Append observations after each FRED series' high-water mark and return the bronze table.

    Existing files are not rewritten. Use `upsert_revisions` to apply revisions to earlier dates.
    """
    workspace = Workspace(spark, input_dir, lake_root)
    _load(workspace, "incremental_fred", [fred_feed(workspace)])
    return workspace.history()


def ingest_incremental_sdmx(
    spark: SparkSession, input_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Upsert new observations for each SDMX entry and return the bronze table.

    Each entry resumes after the earliest high-water mark among its series.
    """
    workspace = Workspace(spark, input_dir, lake_root)
    _load(workspace, "incremental_sdmx", [sdmx_feed(workspace)])
    return workspace.sdmx_history()


def ingest_live_providers(
    spark: SparkSession,
    input_dir: str,
    lake_root: str | None = None,
    connection: Connection | None = None,
) -> DataFrame:
    """Download new observations and balance series units from the providers and return the log.

    The default connection reads its API key from the `FRED_API_KEY` environment variable. If a
    request fails, its panel's history is left unchanged, and a `DownloadError` is raised after the
    other panels are merged and all results are logged.
    """
    workspace = Workspace(spark, input_dir, lake_root)
    return _load(
        workspace,
        "live",
        all_feeds(workspace),
        connection=connection or LiveProviders(),
    ).summary()


def ingest_checked(
    spark: SparkSession,
    input_dir: str,
    lake_root: str | None = None,
    connection: Connection | None = None,
    strict: bool = False,
) -> DataFrame:
    """Request every catalog entry and incrementally load the panels whose requests all succeed.

    Returns each request with its outcome and its entry's row counts. Without a connection, saved
    responses are replayed from the input tables. With `strict`, as used by the CLI, any failed
    request raises a `DownloadError` after it has been logged.
    """
    workspace = Workspace(spark, input_dir, lake_root)
    feeds = all_feeds(workspace)
    run = Run(workspace.lake, "checked")
    connection = connection or ReplayConnection(workspace.inputs)
    load = Load(workspace, feeds, run, connection=connection, whole_catalog=True)
    run.complete(
        {name: step for name, step in load.steps().items() if name != "check_downloads"}
    )
    if strict:
        load.check_downloads()
    return (
        load.downloads.outcomes()
        .join(load.counts(), REQUEST_KEY, "left")
        .select(
            *REQUEST_KEY,
            "succeeded",
            "panel_held",
            col("rows_fetched").alias("rows_new"),
            col("rows_total").alias("rows_stored"),
        )
    )
