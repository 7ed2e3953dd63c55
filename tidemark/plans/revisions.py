"""Jobs that upsert revised and late-arriving values into bronze and refresh the feature table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators import liquidity
from tidemark.operators.features import liquidity_features
from tidemark.operators.history import FRED_KEY
from tidemark.operators.joins import broadcast_if_small, materialize_keys
from tidemark.operators.refresh import differing_panels
from tidemark.plans.builds import current_sources
from tidemark.plans.feeds import fred_feed
from tidemark.plans.loads import Load
from tidemark.plans.runs import Run
from tidemark.plans.workspace import Workspace
from tidemark.session import materialize
from tidemark.sources.connections import Connection
from tidemark.sources.lake import export_copy
from tidemark.sources.loading import detect_changes, add_upsert_outcomes
from tidemark.sources.schemas import FRED_BRONZE

LOOKBACK_DAYS = 30

_CHANGES_SCHEMA = {name: FRED_BRONZE[name] for name in FRED_KEY} | {"outcome": "string"}


def _build_lookback_load(
    workspace: Workspace, job: str, days: int, connection: Connection | None
) -> Load:
    feeds = [fred_feed(workspace)]
    run = Run(workspace.lake, job)
    return Load(workspace, feeds, run, lookback_days=days, connection=connection)


def upsert_revisions(
    spark: SparkSession,
    input_dir: str,
    lake_root: str | None = None,
    connection: Connection | None = None,
    lookback_days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Load new FRED observations and refetch the lookback window to upsert revisions.

    Returns the bronze table with an `outcome` column: 'inserted', 'revised' or 'kept'.
    """
    workspace = Workspace(spark, input_dir, lake_root)
    load = _build_lookback_load(workspace, "revisions", lookback_days, connection)
    (feed,), changes_table = load.feeds, workspace.lake.table(
        f"{load.run.staging}/changes", _CHANGES_SCHEMA
    )

    def fetch_and_detect_changes() -> None:
        load.fetch()
        existing_df = feed.bronze.read_or_empty()
        changes_table.overwrite_directly(
            detect_changes(existing_df, load.fetched(feed), FRED_KEY)
        )

    load.run.complete(load.steps() | {"fetch": fetch_and_detect_changes})
    return add_upsert_outcomes(workspace.history(), changes_table.read(), FRED_KEY)


def refresh_features(
    spark: SparkSession,
    input_dir: str,
    lake_root: str | None = None,
    connection: Connection | None = None,
    lookback_days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Upsert revisions and recompute features for the affected panels only.

    A panel is affected if its required series or their units have changed since its features were
    built, regardless of which job changed them. The feature table is built first if it is missing.
    The silver tables are not updated until the next full build.
    """
    workspace = Workspace(spark, input_dir, lake_root)
    load = _build_lookback_load(
        workspace, "refresh_features", lookback_days, connection
    )
    features_table = workspace.lake.features
    sources_table = workspace.lake.feature_sources

    def compute_features(observations: DataFrame) -> DataFrame:
        liquidity_df = liquidity.net_liquidity(observations, workspace.balance_units())
        return liquidity_features(
            liquidity_df, liquidity.central_bank_assets(observations)
        )

    def build_if_missing() -> None:
        if not (features_table.exists() and sources_table.exists()):
            features_table.overwrite(compute_features(workspace.observations()))
            sources_table.overwrite(current_sources(workspace))

    def refresh_affected_panels() -> None:
        sources_df = materialize(current_sources(workspace), "sources")
        affected_panels = differing_panels(sources_table.read(), sources_df)
        affected_panels, size_in_bytes = materialize_keys(
            affected_panels, "affected-panels"
        )
        if size_in_bytes:
            panel_keys = broadcast_if_small(affected_panels, size_in_bytes)
            affected_observations = workspace.observations().join(
                panel_keys, "panel_id", "left_semi"
            )
            features_table.replace(compute_features(affected_observations), panel_keys)
            export_copy(features_table, only_if_present=True)
            sources_table.overwrite(sources_df)

    setup_steps = {
        "adopt_history": load.adopt_history,
        "first_features": build_if_missing,
    }
    load.run.complete(
        setup_steps | load.steps() | {"merge_features": refresh_affected_panels}
    )
    return features_table.read()
