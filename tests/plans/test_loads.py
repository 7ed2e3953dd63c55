"""Tests for loading into an existing lake and for handling load failures."""

import json
import logging
from pathlib import Path

import pytest

from tests.support import day, fred_payload, minute, collect_sorted_rows, write_inputs
from tidemark.errors import InputError
from tidemark.plans import backlog, ingest, providers, revisions
from tidemark.plans.workspace import Workspace
from tidemark.sources.connections import LiveProviders

CATALOG = [{"panel_id": panel_id, "series_id": "A"} for panel_id in (1, 2)]
HISTORY = [
    entry | {"obs_id": n, "obs_date": day(n), "obs_value": n, "loaded_at": minute(0)}
    for entry in CATALOG
    for n in (1, 2)
]
UNTOUCHED_PANEL = [(2, day(1), 1), (2, day(2), 2)]
REVISED_AND_NEW = (day(2), 20), (day(3), 3), (day(3), 30)


def make_response(response_id, *observations, load_kind="incremental", panel_id=1):
    id_fields = {"response_id": response_id, "panel_id": panel_id, "series_id": "A"}
    payload = fred_payload(*observations)
    return id_fields | {"load_kind": load_kind, "http_status": 200, "payload": payload}


@pytest.fixture
def given(tmp_path):
    def write(*responses, **overrides):
        tables = {"fred_catalog": CATALOG, "fred_observations": HISTORY} | overrides
        return write_inputs(
            tmp_path / "inputs", fred_responses=list(responses), **tables
        )

    return write


def values(bronze_df):
    return collect_sorted_rows(bronze_df, "panel_id", "obs_date", "obs_value")


def get_bronze_mtimes(root):
    return {path: path.stat().st_mtime_ns for path in Path(root, "bronze").rglob("*")}


def test_saved_revision_overwrites_value_from_live_ingest(spark, given, lake_root):
    payload = fred_payload((day(3), 3))
    # Fake API key.
    connection = LiveProviders("made-up-key", transport=lambda *args: (200, payload))
    ingest.ingest_live_providers(spark, given(), lake_root, connection)
    revised_df = revisions.upsert_revisions(
        spark, given(make_response(1, (day(3), 33))), lake_root
    )
    outcomes = collect_sorted_rows(
        revised_df.filter("obs_value > 2"), "panel_id", "obs_value", "outcome"
    )
    assert outcomes == [(1, 33, "revised"), (2, 3, "kept")]


def test_backlog_is_ingested_in_weekly_batches(spark, given, lake_root):
    sunday = {"fetched_at": minute(7 * 1440 - 1)}
    monday = {"fetched_at": minute(7 * 1440)}
    input_dir = given(
        make_response(1, (day(2), 99), (day(3), 3)) | sunday,
        make_response(2, (day(1), 5), load_kind="full") | monday,
        make_response(3, (day(1), 99), (day(2), 6)) | monday,
    )
    weekly_df = backlog.ingest_backlog(spark, input_dir, lake_root).filter(
        "panel_id = 1"
    )
    assert collect_sorted_rows(weekly_df.drop("panel_id", "provider", "entry_key")) == [
        (day(1), 0, 1, 3, day(3), 6),
        (day(8), 1, 1, 2, day(2), 11),
    ]


def test_full_load_replaces_series_unless_response_is_empty(spark, given, lake_root):
    input_dir = given(
        make_response(1, (day(8), 8), load_kind="full"),
        make_response(2, (day(2), 7), (day(9), 9), load_kind="full"),
        make_response(3, load_kind="full", panel_id=2),
    )
    for _ in range(3):
        bronze_df = ingest.ingest_full_fred(spark, input_dir, lake_root)
        assert values(bronze_df) == values(
            spark.read.parquet(f"{lake_root}/bronze/fred")
        )
        assert values(bronze_df) == [(1, day(2), 7), (1, day(9), 9), *UNTOUCHED_PANEL]


@pytest.mark.parametrize(
    "job", [ingest.ingest_full, ingest.ingest_incremental, providers.validate_catalog]
)
def test_empty_fred_catalog_raises_before_any_write(spark, given, lake_root, job):
    with pytest.raises(InputError, match="lists no series"):
        job(spark, given(fred_catalog=[]), lake_root)
    assert not Path(lake_root).exists()


def test_rejected_entries_are_reported_and_skipped(spark, given, lake_root, caplog):
    entry = {
        "entry_id": 1,
        "panel_id": 1,
        "provider": "OECD",
        "flow": "F",
        "request_key": "K",
    }
    input_dir = given(sdmx_catalog=[entry], sdmx_responses=[])
    with caplog.at_level(logging.WARNING):
        log_df = ingest.ingest_full(spark, input_dir, lake_root)
    assert (
        collect_sorted_rows(log_df, "provider", "rows_loaded", "rows_stored")
        == [("FRED", 0, 2)] * 2
    )
    assert "rejected sdmx entries: 1 rows" in caplog.text
    rejected_df = spark.read.parquet(f"{lake_root}/reports/rejected_sdmx_entries")
    assert collect_sorted_rows(rejected_df, "reject_reason") == [("unknown_provider",)]


def test_unparseable_rows_are_quarantined_with_failed_field(spark, given, lake_root):
    # The malformed values are synthetic.
    raw_values = [("2024", "1"), ("2024-W01", "1"), ("2024", "n/a"), (None, None)]
    rows = [
        {
            "obs_id": n,
            "entry_id": 1,
            "series_key": "A",
            "period_text": period,
            "value_text": value,
        }
        for n, (period, value) in enumerate(raw_values)
    ]
    cleaned_df = providers.clean_observations(
        spark, given(sdmx_observations=rows), lake_root
    )
    assert collect_sorted_rows(cleaned_df) == [(1, "A", day(1), 1)]
    quarantined_df = spark.read.parquet(f"{lake_root}/reports/unreadable_observations")
    expected_failures = [
        (1, "period_text"),
        (2, "value_text"),
        (3, "period_text,value_text"),
    ]
    assert (
        collect_sorted_rows(quarantined_df, "obs_id", "failed_field")
        == expected_failures
    )


def test_units_use_latest_response_across_lake_and_inputs(spark, given, lake_root):
    def make_metadata(units, *response_ids):
        response = {
            "http_status": 200,
            "payload": json.dumps({"seriess": [{"units": units}]}),
        }
        return [
            entry | response | {"response_id": n}
            for entry, n in zip(CATALOG, response_ids)
        ]

    providers.series_units(
        spark, given(fred_metadata=make_metadata("Billions", 2, 3)), lake_root
    )
    workspace = Workspace(
        spark, given(fred_metadata=make_metadata("Millions", 1, 4)), lake_root
    )
    assert collect_sorted_rows(workspace.units(), "panel_id", "multiplier") == [
        (1, 1000),
        (2, 1),
    ]
