"""Tests that streams converge to the batch result regardless of batching, order or restarts."""

from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests import textbook
from tests.support import (
    assert_tables_equal,
    make_input_table,
    read_input,
    collect_sorted_rows,
    run_duckdb_sql,
    write_inputs,
)
from tidemark.plans import builds_sql, streams, streams_sql
from tidemark.plans.workspace import Workspace
from tidemark.sources.lake import Lake
from tidemark.sources.schemas import HMM_FEATURES
from tidemark.streaming import batches


class FileStreamHarness:
    """Writes input rows to a landing directory and runs a job on one file per micro-batch."""

    def __init__(self, spark, inputs, base_dir, job, table):
        self.spark = spark
        self.inputs = inputs
        self.job = job
        self.table = table
        self.root = str(base_dir / "lake")
        self.landing = base_dir / "landing"
        self.landing.mkdir()
        self.rows = read_input(inputs, table)

    def deliver(self, *row_batches):
        for rows in row_batches:
            file_index = len(list(self.landing.iterdir()))
            pq.write_table(
                make_input_table(self.table, rows),
                self.landing / f"{file_index}.parquet",
            )
        landing_config = streams.Landing(str(self.landing), files_per_batch=1)
        return self.job(self.spark, self.inputs, self.root, landing_config)

    def forget_last_commit(self):
        """Delete the last checkpoint commit to simulate a crash just after merging that batch."""
        last_commit = max(Path(self.root).glob("streams/checkpoints/*/commits/[0-9]*"))
        last_commit.unlink()
        last_commit.with_name(f".{last_commit.name}.crc").unlink()


@pytest.mark.parametrize(
    ("job", "table", "statement"),
    [
        (
            streams.stream_ingest_fred,
            "fred_responses",
            streams_sql.STREAMED_FRED_BRONZE,
        ),
        (
            streams.stream_ingest_sdmx,
            "sdmx_responses",
            streams_sql.STREAMED_SDMX_BRONZE,
        ),
        (
            streams.stream_high_water_marks,
            "fred_observations",
            streams_sql.HIGH_WATER_MARKS,
        ),
        (streams.stream_net_liquidity, "fred_observations", builds_sql.NET_LIQUIDITY),
        (
            streams.stream_latest_zscores,
            "intraday_quotes",
            streams_sql.LATEST_QUOTE_SCORES,
        ),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_stream_matches_batch_with_late_rows_duplicates_and_replay(
    spark, inputs, tmp_path, monkeypatch, job, table, statement
):
    monkeypatch.setattr(batches, "BATCHES_PER_COMPACTION", 2)
    harness = FileStreamHarness(spark, inputs, tmp_path, job, table)
    newer_half = harness.rows[len(harness.rows) // 2 :]
    harness.deliver(newer_half[::2])
    harness.forget_last_commit()
    result_df = harness.deliver(
        harness.rows[: len(harness.rows) // 2 + 20] + newer_half[1::2]
    )
    assert_tables_equal(result_df, run_duckdb_sql(statement, inputs), tolerance=1e-7)
    if table.endswith("responses"):
        log_rows = collect_sorted_rows(
            Lake(spark, harness.root).ingest_log.read(),
            "batch",
            "panel_id",
            "entry_key",
        )
        assert len({batch for batch, *_ in log_rows}) == 2 and len(log_rows) == len(
            set(log_rows)
        )


def test_net_liquidity_stream_bootstraps_from_bronze_history(spark, inputs, tmp_path):
    harness = FileStreamHarness(
        spark, inputs, tmp_path, streams.stream_net_liquidity, "fred_observations"
    )
    rows = sorted(harness.rows, key=lambda row: row["obs_id"])
    history_dir = write_inputs(tmp_path / "earlier", fred_observations=rows[:-300])
    Workspace(spark, history_dir, harness.root).adopt_fred_history()
    assert_tables_equal(
        harness.deliver(rows[-300:]), run_duckdb_sql(builds_sql.NET_LIQUIDITY, inputs)
    )


def test_changes_are_compacted_and_single_panel_reads_one_bucket(
    spark, inputs, tmp_path, monkeypatch
):
    monkeypatch.setattr(batches, "BATCHES_PER_COMPACTION", 2)
    harness = FileStreamHarness(
        spark, inputs, tmp_path, streams.stream_net_liquidity, "fred_observations"
    )
    panel_rows = [
        row
        for row in harness.rows
        if (row["panel_id"], row["series_id"]) == (1, "WALCL")
    ]
    result_df = harness.deliver(harness.rows, *(panel_rows[n::4] for n in range(4)))
    lake = Lake(spark, harness.root)
    assert not list(Path(harness.root).rglob("_changes/*"))
    assert_tables_equal(spark.read.parquet(lake.net_liquidity.path), result_df)

    panel_df = spark.sql("select 1L as panel_id")
    pruned_df = batches.prune_to_panel_buckets(
        lake.streamed_balances.versions(), panel_df
    )
    scanned_buckets = {
        Path(file).parent
        for (file,) in pruned_df.selectExpr("input_file_name()").collect()
    }
    assert (
        len(scanned_buckets)
        == 1
        < len(list(Path(lake.streamed_balances.path).glob("bucket=*")))
    )


def expected_current_regimes(inputs):
    panels = textbook.load_panels(inputs, HMM_FEATURES)
    models = sorted(
        textbook.load_valid_hmms(inputs), key=lambda model: model["model_id"]
    )
    latest_models = {
        model["panel_id"]: model for model in models if model["panel_id"] in panels
    }
    for panel_id, model in sorted(latest_models.items()):
        panel_pdf = panels[panel_id]
        _, filtered_probs, *_ = textbook.forward_backward(
            model, textbook.scale_features(panel_pdf, HMM_FEATURES, model)
        )
        liquidity_scores = (model["means"] * model["scales"])[:, :2].sum(axis=1)
        probs = filtered_probs[-1, np.argsort(-liquidity_scores, kind="stable")]
        yield panel_id, model["model_id"], panel_pdf.observed_at.max(), len(
            panel_pdf
        ), probs.argmax(), *probs


def test_current_regimes_match_reference_for_in_order_and_late_rows(
    spark, inputs, tmp_path
):
    harness = FileStreamHarness(
        spark, inputs, tmp_path, streams.stream_current_regime, "regime_features"
    )
    delayed_keys = {
        (panel_id, panel_pdf.observed_at.iloc[-1 - panel_id % 2])
        for panel_id, panel_pdf in textbook.load_panels(
            inputs, HMM_FEATURES, min_rows=2
        ).items()
    }
    rows_by_delay_flag = {True: [], False: []}
    for row in harness.rows:
        rows_by_delay_flag[
            (row["panel_id"], row["observed_at"]) in delayed_keys
        ].append(row)
    harness.deliver(rows_by_delay_flag[False])
    harness.forget_last_commit()
    current_regimes = collect_sorted_rows(harness.deliver(rows_by_delay_flag[True]))

    for actual, expected in zip(
        current_regimes, expected_current_regimes(inputs), strict=True
    ):
        assert actual[:5] == expected[:5]
        np.testing.assert_allclose(actual[5:], expected[5:], atol=1e-9)


def test_stream_without_input_files_returns_empty_table(spark, inputs, tmp_path):
    harness = FileStreamHarness(
        spark, inputs, tmp_path, streams.stream_latest_zscores, "intraday_quotes"
    )
    assert harness.deliver().isEmpty()
