"""Weekly backfill of saved responses that were never loaded."""

from __future__ import annotations

from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, trunc

from tidemark.plans.feeds import Feed, all_feeds
from tidemark.plans.loads import Load
from tidemark.plans.runs import Run, Steps
from tidemark.plans.workspace import Workspace
from tidemark.sources.schemas import create_empty_df
from tidemark.sources.tables import Table

_ENTRY_KEY = ["panel_id", "provider", "entry_key"]
_WEEKLY_REPORT_SCHEMA = {
    "week_start": "date",
    "panel_id": "bigint",
    "provider": "string",
    "entry_key": "string",
    "rows_loaded": "bigint",
    "rows_new": "bigint",
    "rows_stored": "bigint",
    "last_date": "date",
    "value_sum": "double",
}


def ingest_backlog(
    spark: SparkSession, input_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Backfill saved responses, oldest week first, with a full and then an incremental load per week.

    Returns, per week and entry, the row counts of both loads and the resulting bronze statistics.
    An interrupted run resumes from the step and week where it stopped.
    """
    workspace = Workspace(spark, input_dir, lake_root)
    feeds = all_feeds(workspace)
    run = Run(workspace.lake, "backlog")
    fetch_week = trunc(col("fetched_at").cast("date"), "week")
    response_weeks = (
        workspace.inputs.read(feed.endpoint.table).select(fetch_week) for feed in feeds
    )
    # Safe to collect: there is one row per week, regardless of the number of responses.
    week_starts = reduce(DataFrame.union, response_weeks).dropna().distinct().collect()

    steps: Steps = {"adopt_history": Load(workspace, feeds, run).adopt_history}
    reports = []
    for (monday,) in sorted(week_starts):
        loads = [
            Load(
                workspace,
                feeds,
                run,
                full,
                saved_where=fetch_week == monday,
                part=f"-{monday}-{load_type}",
            )
            for load_type, full in (("full", True), ("incremental", False))
        ]
        for load in loads:
            steps |= {name + load.part: step for name, step in load.steps().items()}
        reports.append(
            workspace.lake.table(f"{run.staging}/weeks/{monday}", _WEEKLY_REPORT_SCHEMA)
        )
        steps[f"describe-{monday}"] = partial(
            _write_weekly_report, reports[-1], monday, *loads
        )
    run.complete(steps)
    return reduce(
        DataFrame.union,
        (table.read() for table in reports),
        create_empty_df(spark, _WEEKLY_REPORT_SCHEMA),
    )


def _write_weekly_report(
    report: Table, monday: date, full: Load, increment: Load
) -> None:
    bronze_stats = reduce(DataFrame.union, map(_count_stored_rows, full.feeds))
    full_load_counts = full.summary().select(*_ENTRY_KEY, "rows_loaded")
    report_df = bronze_stats.join(full_load_counts, _ENTRY_KEY).join(
        increment.summary(), _ENTRY_KEY
    )
    report.overwrite_directly(report_df.withColumn("week_start", lit(monday)))


def _count_stored_rows(feed: Feed) -> DataFrame:
    """Compute each entry's row count, last date and value sum directly from the bronze Parquet files."""
    keys = list(feed.endpoint.key)
    totals = (
        feed.bronze.spark.read.parquet(feed.bronze.path)
        .groupBy(*keys)
        .agg(
            count("*").alias("rows_stored"),
            F.max("obs_date").alias("last_date"),
            F.sum("obs_value").alias("value_sum"),
        )
    )
    entry_stats = feed.entries.join(totals, keys, "left").fillna({"rows_stored": 0})
    return entry_stats.select(
        *(f"log.{name}" for name in _ENTRY_KEY), *totals.drop(*keys).columns
    )
