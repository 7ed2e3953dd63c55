"""Catalog validation and parsing: the entries to load, their dataset names and date bounds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    isnull,
    lit,
    struct,
    upper,
    when,
)

from tidemark.functions.dates import parse_day, period_end, period_start
from tidemark.functions.payloads import null_if_empty
from tidemark.operators.joins import prepare_for_skew_join
from tidemark.sources.sdmx import SERVICE_URLS


def validate_sdmx_catalog(
    sdmx_catalog: DataFrame, fred_catalog: DataFrame
) -> DataFrame:
    """Add an `accepted` flag and the first applicable `reject_reason` to each entry.

    SDMX data only supplements FRED data, so entries of panels with no FRED series are rejected.
    """
    fred_panels = fred_catalog.select(
        "panel_id", lit(True).alias("has_fred")
    ).distinct()
    reason = (
        when(isnull("has_fred"), "no_fred_series")
        .when(isnull(null_if_empty("provider")), "missing_provider")
        .when(isnull(null_if_empty("flow")), "missing_flow")
        .when(isnull(null_if_empty("request_key")), "missing_key")
        .when(~upper("provider").isin(*SERVICE_URLS), "unknown_provider")
    )
    joined_df = sdmx_catalog.join(
        prepare_for_skew_join(fred_panels), "panel_id", "left"
    )
    return joined_df.select(
        *sdmx_catalog.columns,
        isnull(reason).alias("accepted"),
        reason.alias("reject_reason"),
    )


def build_fred_entries(fred_catalog: DataFrame) -> DataFrame:
    """Return each series with parsed date bounds and a `log` struct of ingest log identifiers."""
    return fred_catalog.select(
        "panel_id",
        "series_id",
        parse_day(col("start_date")).alias("catalog_start"),
        parse_day(col("end_date")).alias("catalog_end"),
        struct(
            "panel_id",
            lit("FRED").alias("provider"),
            col("series_id").alias("entry_key"),
            col("series_id").alias("dataset"),
        ).alias("log"),
    )


def build_sdmx_entries(validated_catalog: DataFrame) -> DataFrame:
    """Return accepted entries with parsed date bounds and a `log` struct of ingest log identifiers."""
    dataset = coalesce(
        null_if_empty("dataset_name"), concat_ws("_", "provider", "flow")
    )
    return validated_catalog.filter("accepted").select(
        "entry_id",
        upper("provider").alias("provider"),
        "flow",
        "request_key",
        "start_period",
        "end_period",
        period_start(col("start_period")).alias("catalog_start"),
        period_end(col("end_period")).alias("catalog_end"),
        struct(
            "panel_id",
            "provider",
            col("entry_id").cast("string").alias("entry_key"),
            dataset.alias("dataset"),
        ).alias("log"),
    )
