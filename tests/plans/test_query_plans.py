"""Query plan tests for scalability problems that would not slow down small test tables."""

import re

import pytest

from tests.support import collect_sorted_rows, settings
from tidemark.errors import InputError
from tidemark.models.regimes import relabel_states
from tidemark.models.sequences import Sequences
from tidemark.operators import joins, slices
from tidemark.plans import ingest, intraday, providers, reports, series, stored_models
from tidemark.plans.workspace import Workspace
from tidemark.session import materialize, new_scratch_path
from tidemark.sources import loading

UNSCALABLE_PLAN_PATTERN = (
    "SinglePartition|CartesianProduct|NestedLoopJoin|BroadcastExchange|BatchEvalPython"
)


@pytest.fixture
def nothing_is_small(spark, monkeypatch):
    """Simulate large inputs by forcing series to be sliced and broadcast size checks to fail."""
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    conf = {"spark.sql.autoBroadcastJoinThreshold": -1, slices.SLICE_ROWS_SETTING: 64}
    with settings(spark, conf):
        yield


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def test_net_liquidity_pushes_down_series_filter_and_preaggregates_reloads(
    spark, inputs, plan_of
):
    plan = plan_of(Workspace(spark, inputs).net_liquidity())
    assert plan.count("In(series_id, [RRPONTSYD,WALCL,WTREGEN])") == 2
    assert "partial_max_by(obs_value" in plan
    assert not re.search("loaded_at|Python|Arrow", plan)


@pytest.mark.parametrize(
    "job",
    [
        intraday.intraday_align_rates,
        intraday.intraday_forward_fill,
        intraday.intraday_rolling_zscores,
        intraday.approx_history_percentiles,
        providers.plan_sdmx_requests,
        reports.net_liquidity_vintages,
        series.align_series,
        series.normalize_units,
        stored_models.hmm_best_model,
    ],
)
@pytest.mark.usefixtures("nothing_is_small")
def test_large_inputs_avoid_broadcasts_and_single_partition_stages(
    spark, inputs, plan_of, job
):
    assert not re.search(UNSCALABLE_PLAN_PATTERN, plan_of(job(spark, inputs)))


@pytest.mark.parametrize(
    "job",
    [
        intraday.intraday_changes,
        intraday.intraday_forward_fill,
        stored_models.regime_spells,
    ],
)
@pytest.mark.usefixtures("nothing_is_small")
def test_repartitions_by_slice_even_after_join_on_series_key(
    spark, inputs, plan_of, job
):
    assert f"hashpartitioning({slices.SLICE_COLUMN}#" in plan_of(job(spark, inputs))


def test_skewed_panel_is_split_across_blocks(spark):
    skewed_df = spark.range(120_000).selectExpr(
        "if(id % 3 = 0, 0, 1 + id % 100) as panel_id", "id as time", "sin(id) as x"
    )
    block_sizes = (
        Sequences.of(skewed_df, "time", ["x"])
        .blocks.selectExpr("size(rows) as n")
        .toPandas()
        .n
    )
    assert block_sizes.sum() == 120_000 and block_sizes.max() < 16_000


@pytest.mark.usefixtures("nothing_is_small")
def test_relabel_states_distributes_skewed_panel_across_partitions(spark):
    skewed_df = spark.range(30_000).selectExpr(
        "if(id % 3 = 0, 0, id % 500) as panel_id", "id", "1 as raw_state"
    )
    ranking_expr = (
        "transform(array(2, 0, 1), s -> named_struct('raw_state', s)) as ranking"
    )
    with settings(spark, {"spark.sql.adaptive.enabled": False}):
        relabeled_df = relabel_states(
            skewed_df, spark.range(500).selectExpr("id as panel_id", ranking_expr), 500
        )
        partition_ids_df = relabeled_df.where("regime = 2").selectExpr(
            "spark_partition_id() as task"
        )
        partition_sizes = [
            size
            for (size,) in collect_sorted_rows(
                partition_ids_df.groupBy("task").count(), "count"
            )
        ]
    assert sum(partition_sizes) == 30_000 and max(partition_sizes) < 7000


def test_incremental_load_filters_dates_before_aggregating(
    spark, inputs, plan_of, monkeypatch
):
    plans = []
    original_merge_repeats = loading.merge_repeats

    def capture_plan_and_merge(decoded, key):
        plans.append(plan_of(decoded))
        return original_merge_repeats(decoded, key)

    monkeypatch.setattr(loading, "merge_repeats", capture_plan_and_merge)
    ingest.ingest_incremental_fred(spark, inputs)
    assert re.search(r"obs_date#\d+ >= coalesce\(request_start", plans[0])
    assert "LeftSemi" in plans[0]


def test_align_series_does_not_recompute_history(spark, inputs, plan_of):
    assert "max_by" not in plan_of(series.align_series(spark, inputs))


def test_materialize_writes_to_configured_checkpoint_dir(spark, tmp_path):
    with settings(spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": False}):
        with settings(spark, {"spark.checkpoint.dir": str(tmp_path)}):
            files = materialize(spark.range(1), "numbers").inputFiles()
    assert files and all(str(tmp_path) in file for file in files)


def test_cluster_requires_shared_checkpoint_dir(spark, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.conf, "get", lambda key, default: default)
    with pytest.raises(InputError, match="spark.checkpoint.dir"):
        new_scratch_path(spark, "numbers")
