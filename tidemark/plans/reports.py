"""Reports on the liquidity tables for charts, spreadsheets and audits."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators import attribution, audits, summaries
from tidemark.operators.liquidity import NET_LIQUIDITY, PANEL_KEY
from tidemark.operators.windows import get_latest_rows
from tidemark.plans.workspace import Workspace
from tidemark.sources import schemas
from tidemark.sources.csv_files import export_csv, read_csv


def monthly_seasonality(
    spark: SparkSession, input_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Compute monthly mean net liquidity and its year-over-year change."""
    liquidity_df = Workspace(spark, input_dir, lake_root).net_liquidity()
    monthly_df = summaries.monthly_means(liquidity_df, PANEL_KEY, NET_LIQUIDITY)
    return monthly_df.withColumnRenamed("mean", "mean_net_liquidity")


def monthly_heatmap(
    spark: SparkSession, input_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Pivot each panel's mean net liquidity to one row per year and one column per month."""
    liquidity_df = Workspace(spark, input_dir, lake_root).net_liquidity()
    return summaries.year_by_month(liquidity_df, PANEL_KEY, NET_LIQUIDITY)


def latest_net_liquidity(
    spark: SparkSession, input_dir: str, lake_root: str | None = None, count: int = 10
) -> DataFrame:
    """Return the latest `count` net liquidity rows for each panel."""
    liquidity_df = Workspace(spark, input_dir, lake_root).net_liquidity()
    return get_latest_rows(liquidity_df, PANEL_KEY, "obs_date", count)


def approx_liquidity_bands(
    spark: SparkSession, input_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Estimate the 5th, 50th and 95th percentile of net liquidity across panels on each date."""
    liquidity_df = Workspace(spark, input_dir, lake_root).net_liquidity()
    return summaries.quantile_bands(liquidity_df, NET_LIQUIDITY)


def export_net_liquidity_csv(
    spark: SparkSession, input_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Export net liquidity as CSV in date order, then read back and return the exported rows."""
    workspace = Workspace(spark, input_dir, lake_root)
    path = workspace.lake.root / "exports/net_liquidity"
    export_csv(workspace.net_liquidity(), path, PANEL_KEY, "obs_date")
    return read_csv(spark, path, schemas.NET_LIQUIDITY, PANEL_KEY)


def net_liquidity_vintages(
    spark: SparkSession, input_dir: str, lake_root: str | None = None, count: int = 4
) -> DataFrame:
    """Compute point-in-time net liquidity at recent quarter starts, with subsequent revisions.

    This needs every observation version and its load time, so it always reads the input history.
    """
    workspace = Workspace(spark, input_dir, lake_root)
    raw_df = workspace.inputs.read("fred_observations")
    vintage_dates = audits.latest_quarter_starts(raw_df, count)
    return audits.net_liquidity_vintages(
        raw_df, workspace.balance_units(), vintage_dates
    )


def dates_lost_in_join(
    spark: SparkSession, input_dir: str, lake_root: str | None = None
) -> DataFrame:
    """List dates missing from the feature table because they appear in only one silver table."""
    return audits.find_unmatched_dates(
        Workspace(spark, input_dir, lake_root).observations()
    )


def revalue_assets_at_close(
    spark: SparkSession, input_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Value central bank assets at both the daily and the closing intraday exchange rates."""
    workspace = Workspace(spark, input_dir, lake_root)
    return audits.assets_at_close(
        workspace.observations(), workspace.inputs.read("intraday_quotes")
    )


def stale_inputs(
    spark: SparkSession,
    input_dir: str,
    lake_root: str | None = None,
    as_of: date | None = None,
) -> DataFrame:
    """Flag missing or stale required series, which stop a liquidity measure from updating.

    Age is measured at `as_of`, which defaults to the latest date across all panels.
    """
    workspace = Workspace(spark, input_dir, lake_root)
    observations = workspace.observations()
    has_catalog = workspace.inputs.has("fred_catalog")
    catalog_df = (
        workspace.inputs.read("fred_catalog") if has_catalog else observations.limit(0)
    )
    return audits.input_staleness(observations, catalog_df, as_of)


def net_liquidity_contributions(
    spark: SparkSession, input_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Attribute monthly net liquidity changes to Fed assets, reverse repos and Treasury cash."""
    return attribution.balance_contributions(
        Workspace(spark, input_dir, lake_root).net_liquidity()
    )


def assets_currency_effect(
    spark: SparkSession, input_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Attribute monthly changes in central bank assets to balance sheets and exchange rates."""
    return attribution.currency_contributions(
        Workspace(spark, input_dir, lake_root).observations()
    )
