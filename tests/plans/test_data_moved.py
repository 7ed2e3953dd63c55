"""Tests for shuffle and write volume, which limit the table sizes that jobs can handle."""

from functools import partial
from pathlib import Path

import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import expr, lit

from tests.support import (
    assert_tables_equal,
    collect_sorted_rows,
    count_shuffled_rows,
    settings,
)
from tidemark import session
from tidemark.operators import compaction
from tidemark.plans import revisions
from tidemark.plans.workspace import Workspace
from tidemark.sources.lake import Lake, export_copy
from tidemark.sources.loading import detect_changes
from tidemark.sources.tables import KeyedTable

PANELS, DAYS = 20, 200
TOTAL_ROWS = PANELS * DAYS

NO_AUTO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": -1}


@pytest.fixture
def lake(spark, lake_root):
    return Lake(spark, lake_root)


def create_daily_df(spark, num_partitions=4):
    """Create daily observations for each panel, newest first, in evenly sized partitions."""
    return spark.range(TOTAL_ROWS, numPartitions=num_partitions).selectExpr(
        f"id div {DAYS} as panel_id",
        "'WALCL' as series_id",
        f"date_sub(date'2024-12-31', int(id % {DAYS})) as obs_date",
        "double(id) as obs_value",
        "1L as response_id",
    )


@pytest.mark.parametrize(("files", "scattered_panels"), [(4, 0), (3, 2)])
def test_csv_export_shuffles_only_panels_that_span_files(
    spark, lake, files, scattered_panels
):
    table = lake.net_liquidity
    table.overwrite(create_daily_df(spark, files))
    assert (
        count_shuffled_rows(spark, partial(export_copy, table)) // DAYS
        == scattered_panels
    )

    exported_pdfs = [
        pd.read_csv(file) for file in Path(f"{table.path}_csv").glob("*.csv")
    ]
    panel_dates = [
        panel_pdf.obs_date
        for pdf in exported_pdfs
        for _, panel_pdf in pdf.groupby("panel_id")
    ]
    assert len(panel_dates) == PANELS
    assert all(
        len(dates) == DAYS and dates.is_monotonic_increasing for dates in panel_dates
    )


def test_tables_are_compressed_with_zstandard(spark, lake):
    lake.fred_bronze.overwrite(create_daily_df(spark))
    file_metadata = map(pq.read_metadata, Path(lake.fred_bronze.path).glob("*.parquet"))
    assert {
        metadata.row_group(0).column(0).compression for metadata in file_metadata
    } == {"ZSTD"}


def test_compaction_bounds_rows_per_task(spark, lake, monkeypatch):
    monkeypatch.setattr(session, "ROWS_PER_TASK", 2 * DAYS)
    bronze = lake.fred_bronze
    df = create_daily_df(spark)
    bronze.overwrite(df)
    bronze.add_change(df.withColumn("response_id", expr("panel_id % 2 * 2")))
    bronze.compact()
    staged_file_metadata = map(
        pq.read_metadata, Path(f"{bronze.path}_staging").rglob("*.parquet")
    )
    assert max(metadata.num_rows for metadata in staged_file_metadata) <= 3 * DAYS
    response_ids = pd.read_parquet(bronze.path).response_id
    assert response_ids.value_counts().to_dict() == {
        1: TOTAL_ROWS / 2,
        2: TOTAL_ROWS / 2,
    }


def write_observation_history(input_dir, df):
    """Write `df` as an append-only observation history, deriving `obs_id` from `obs_value`."""
    ingest_columns = (
        "bigint(obs_value) as obs_id",
        "timestamp_ntz'2025-01-01' as loaded_at",
    )
    df.selectExpr("*", *ingest_columns).write.parquet(
        f"{input_dir}/fred_observations.parquet"
    )
    return str(input_dir)


def test_history_import_shuffles_once_and_deduplicates_reloads(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(compaction, "ROWS_PER_TASK", DAYS)
    df = create_daily_df(spark)
    reload_values = expr(
        f"explode(transform(sequence(1, {TOTAL_ROWS}), n -> double(n + {TOTAL_ROWS})))"
    )
    reloads_df = df.where("obs_value = 0").withColumn("obs_value", reload_values)
    workspace = Workspace(
        spark, write_observation_history(tmp_path, df.union(reloads_df))
    )
    assert count_shuffled_rows(spark, workspace.adopt_fred_history) < 1.1 * TOTAL_ROWS
    assert collect_sorted_rows(workspace.history(), "obs_value") == [
        (n,) for n in [*range(1, TOTAL_ROWS), 2 * TOTAL_ROWS]
    ]


def test_refresh_filters_affected_panels_with_broadcast_semi_join(
    spark, inputs, capsys, monkeypatch
):
    original_replace = KeyedTable.replace

    def explain_and_replace(table, rows, scope):
        if scope.columns == ["panel_id"]:
            rows.explain()
        original_replace(table, rows, scope)

    monkeypatch.setattr(KeyedTable, "replace", explain_and_replace)
    with settings(spark, NO_AUTO_BROADCAST_CONF):
        revisions.refresh_features(spark, inputs)
    semi_joins = [
        line for line in capsys.readouterr().out.splitlines() if "LeftSemi" in line
    ]
    assert semi_joins and all("BroadcastHashJoin" in line for line in semi_joins)


def test_replacing_one_series_does_not_shuffle_other_series(spark, lake):
    bronze = lake.fred_bronze
    df = create_daily_df(spark)
    bronze.overwrite(df)
    replacement_df = df.where("obs_value < 50").withColumn("obs_value", lit(-1.0))
    replace_series = partial(
        bronze.replace,
        replacement_df,
        replacement_df.select("panel_id", "series_id").distinct(),
    )
    with settings(spark, NO_AUTO_BROADCAST_CONF):
        assert count_shuffled_rows(spark, replace_series) < DAYS
    assert_tables_equal(
        spark.read.parquet(bronze.path), df.where("panel_id > 0").union(replacement_df)
    )


def test_revisions_shuffle_existing_rows_once(spark, lake):
    bronze = lake.fred_bronze
    df = create_daily_df(spark)
    is_last_day = expr("obs_date = '2024-12-31'")
    bronze.overwrite(df)
    updates_df = df.where(is_last_day).withColumn("obs_value", lit(-1.0))
    with settings(spark, NO_AUTO_BROADCAST_CONF):
        changes_df = detect_changes(bronze.read(), updates_df, bronze.key)
        assert count_shuffled_rows(spark, changes_df.collect) < 0.1 * TOTAL_ROWS
        assert collect_sorted_rows(changes_df, "outcome") == [("revised",)] * PANELS
        assert (
            count_shuffled_rows(spark, partial(bronze.upsert, updates_df))
            < 1.1 * TOTAL_ROWS
        )
    assert_tables_equal(
        spark.read.parquet(bronze.path), df.where(~is_last_day).union(updates_df)
    )
