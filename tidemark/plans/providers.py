"""Standalone jobs for each ingestion stage: validation, planning, fetching and decoding."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators.history import (
    sdmx_history,
    get_invalid_sdmx_arrivals,
    filter_valid_rows,
)
from tidemark.plans.downloads import land
from tidemark.plans.workspace import Workspace
from tidemark.sources import fred, loading, sdmx
from tidemark.sources.catalog import build_fred_entries, build_sdmx_entries
from tidemark.sources.connections import (
    Connection,
    ReplayConnection,
    add_fetch_outcomes,
)
from tidemark.sources.inputs import InputReader


def validate_catalog(
    spark: SparkSession, input_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Validate each SDMX catalog entry and report rejected entries with the rejection reason."""
    workspace = Workspace(spark, input_dir, lake_root)
    workspace.require_fred_catalog()
    workspace.report_rejected_entries()
    return workspace.judged_sdmx_catalog().select(
        "entry_id", "panel_id", "accepted", "reject_reason"
    )


def plan_fred_requests(
    spark: SparkSession, input_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Return each FRED series' high-water mark and the date range the next load will request."""
    workspace = Workspace(spark, input_dir, lake_root)
    high_water_marks = loading.high_water_marks(
        filter_valid_rows(workspace.observations()), fred.SERIES_KEY
    )
    entries = build_fred_entries(workspace.inputs.read("fred_catalog"))
    return loading.plan_incremental_load(
        entries, high_water_marks, fred.SERIES_KEY
    ).select(
        *fred.SERIES_KEY,
        "last_date",
        "request_start",
        "request_end",
        loading.is_due().alias("is_due"),
    )


def plan_sdmx_requests(
    spark: SparkSession, input_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Return the request that the next load will make for each accepted SDMX entry."""
    workspace = Workspace(spark, input_dir, lake_root)
    high_water_marks = loading.high_water_marks(
        workspace.sdmx_history(), sdmx.SERIES_KEY
    )
    entries = build_sdmx_entries(workspace.judged_sdmx_catalog())
    return loading.plan_incremental_load(
        entries, high_water_marks, sdmx.ENTRY_KEY
    ).select(
        "entry_id",
        "provider",
        "log.dataset",
        sdmx.build_request_path().alias("request_path"),
        "request_start",
        "request_end",
    )


def fetch_fred(
    spark: SparkSession,
    input_dir: str,
    lake_root: str | None = None,
    connection: Connection | None = None,
) -> DataFrame:
    """Fetch every FRED catalog series, with up to five attempts each, and land the responses.

    Without a connection, saved responses are replayed from the input tables.
    """
    workspace = Workspace(spark, input_dir, lake_root)
    entries = build_fred_entries(workspace.inputs.read("fred_catalog"))
    requests = fred.build_observation_requests(loading.plan_full_load(entries))
    connection = connection or ReplayConnection(workspace.inputs)
    attempts = land(
        workspace.lake, "latest", requests, fred.OBSERVATIONS_ENDPOINT, connection
    )
    return add_fetch_outcomes(
        requests.select(*fred.SERIES_KEY), attempts, fred.OBSERVATIONS_ENDPOINT
    )


def fetch_sdmx(
    spark: SparkSession,
    input_dir: str,
    lake_root: str | None = None,
    connection: Connection | None = None,
) -> DataFrame:
    """Fetch every accepted SDMX entry without retries and land the responses.

    Without a connection, saved responses are replayed from the input tables.
    """
    workspace = Workspace(spark, input_dir, lake_root)
    requests = sdmx.build_data_requests(
        loading.plan_full_load(build_sdmx_entries(workspace.judged_sdmx_catalog()))
    )
    connection = connection or ReplayConnection(workspace.inputs)
    attempts = land(workspace.lake, "latest", requests, sdmx.DATA_ENDPOINT, connection)
    request_details = requests.select(
        "entry_id", "provider", "request_path", "accept_header"
    )
    return add_fetch_outcomes(request_details, attempts, sdmx.DATA_ENDPOINT).drop(
        "attempts"
    )


def parse_fred(spark: SparkSession, input_dir: str) -> DataFrame:
    """Decode all saved FRED responses into observations, preserving their arrival order."""
    return fred.decode_observations(
        InputReader(spark, input_dir).read("fred_responses")
    )


def parse_sdmx_json(spark: SparkSession, input_dir: str) -> DataFrame:
    """Decode the saved ECB and BIS responses into observations keyed by series."""
    return sdmx.decode_sdmx_json(InputReader(spark, input_dir).read("sdmx_responses"))


def parse_imf_compact(spark: SparkSession, input_dir: str) -> DataFrame:
    """Decode the saved IMF responses into observations keyed by series."""
    return sdmx.decode_imf_compact(InputReader(spark, input_dir).read("sdmx_responses"))


def series_units(
    spark: SparkSession, input_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Store each series' units and conversion factor to millions, and report unrecognized units."""
    workspace = Workspace(spark, input_dir, lake_root)
    workspace.lake.series_units.overwrite(
        fred.decode_units(workspace.inputs.read("fred_metadata"))
    )
    units = workspace.lake.series_units.read()
    workspace.report_unrecognized(units)
    return units.drop("response_id")


def clean_observations(
    spark: SparkSession, input_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Parse SDMX history stored as text and deduplicate to one typed value per series and date.

    Unparseable rows are reported along with the invalid field.
    """
    workspace = Workspace(spark, input_dir, lake_root)
    raw_observations = workspace.inputs.read("sdmx_observations")
    workspace.lake.report(
        "unreadable_observations",
        get_invalid_sdmx_arrivals(raw_observations),
        logging.WARNING,
    )
    return sdmx_history(raw_observations)
