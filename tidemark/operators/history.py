"""Reduce raw arrivals with duplicates, revisions and invalid rows to one valid value per key."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    expr,
    inline,
    isnotnull,
    isnull,
    lit,
    max_by,
    nullif,
    struct,
    when,
)

from tidemark.functions.dates import parse_period
from tidemark.functions.numbers import is_finite, parse_number

FRED_KEY = ("panel_id", "series_id", "obs_date")
SDMX_KEY = ("entry_id", "series_key", "obs_date")
QUOTE_KEY = ("series_id", "quoted_at")


def filter_valid_rows(df: DataFrame, time_col: str = "obs_date") -> DataFrame:
    """Keep the rows with a non-null `time_col` and a finite `obs_value`."""
    return df.filter(isnotnull(time_col) & is_finite("obs_value"))


def keep_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_col: str
) -> DataFrame:
    """Keep the row with the highest `order_col` per key. Tied rows must be exact duplicates.

    Uses an aggregation rather than a window, so each task pre-aggregates its rows before the
    shuffle and heavily reloaded keys do not cause skew.
    """
    value_cols = [name for name in df.columns if name not in keys]
    # Separate fixed-width results keep this a hash aggregation; a struct would need a sort.
    latest_values = [
        expr(f"max_by(`{name}`, {order_col}) as `{name}`") for name in value_cols
    ]
    return df.groupBy(*keys).agg(*latest_values).select(*df.columns)


def fred_history(arrivals: DataFrame) -> DataFrame:
    """Return the latest valid value for each panel, series and date."""
    return keep_latest_per_key(filter_valid_rows(arrivals), FRED_KEY, "obs_id").select(
        *FRED_KEY, "obs_value"
    )


def quote_history(arrivals: DataFrame) -> DataFrame:
    """Return the latest valid quote for each series and timestamp."""
    quotes = keep_latest_per_key(
        filter_valid_rows(arrivals, "quoted_at"), QUOTE_KEY, "quote_id"
    )
    return quotes.select(*QUOTE_KEY, "obs_value")


def deduplicate_arrivals(
    arrivals: DataFrame,
    superseded: DataFrame,
    preprocess: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Deduplicate the valid arrivals. Ids found only in `superseded` get a null value.

    `preprocess` can filter and repartition the union of both inputs before aggregation.
    """
    combined = preprocess(
        filter_valid_rows(arrivals).unionByName(superseded, allowMissingColumns=True)
    )
    return combined.groupBy(*FRED_KEY, "obs_id").agg(
        F.max("obs_value").alias("obs_value"), F.max("loaded_at").alias("loaded_at")
    )


def compact_arrivals(deduplicated: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Reduce `deduplicate_arrivals` output to the latest row with a non-null value per key.

    The `versions` count and any `extra_aggs` are computed over all of the key's arrivals.
    """
    valid_obs_id = when(isnotnull("obs_value"), col("obs_id"))
    compacted = deduplicated.groupBy(*FRED_KEY).agg(
        max_by("obs_value", valid_obs_id).alias("obs_value"),
        F.max(valid_obs_id).alias("obs_id"),
        max_by("loaded_at", valid_obs_id).alias("loaded_at"),
        count("*").alias("versions"),
        *extra_aggs,
    )
    return compacted.dropna(subset="obs_id")


def _parse_observations(
    df: DataFrame, keep_cols: Sequence[str], date_expr: Column, value_expr: Column
) -> DataFrame:
    # Catalyst does not push filters below a generator, so null checks on the results do
    # not parse the text a second time.
    parsed = struct(date_expr.alias("obs_date"), value_expr.alias("obs_value"))
    return df.select(*keep_cols, inline(array(parsed)))


def parse_valid_observations(
    df: DataFrame, keep_cols: Sequence[str], date_expr: Column, value_expr: Column
) -> DataFrame:
    """Return `keep_cols` with `obs_date` and `obs_value`, dropping rows where either fails to parse."""
    return _parse_observations(df, keep_cols, date_expr, value_expr).dropna(
        subset=["obs_date", "obs_value"]
    )


def parse_sdmx_arrivals(arrivals: DataFrame) -> DataFrame:
    """Add `obs_date`, `obs_value` and `failed_field`, which lists any fields that failed to parse."""
    date_expr = parse_period(col("period_text"))
    value_expr = parse_number(col("value_text"))
    failed_fields = concat_ws(
        ",",
        when(isnull("obs_date"), "period_text"),
        when(isnull("obs_value"), "value_text"),
    )
    parsed = _parse_observations(arrivals, arrivals.columns, date_expr, value_expr)
    return parsed.withColumn("failed_field", nullif(failed_fields, lit("")))


def sdmx_history(arrivals: DataFrame) -> DataFrame:
    """Parse raw text rows and return the latest valid value for each entry, series and date."""
    valid_df = parse_sdmx_arrivals(arrivals).filter(isnull("failed_field"))
    return keep_latest_per_key(valid_df, SDMX_KEY, "obs_id").select(
        *SDMX_KEY, "obs_value"
    )


def get_invalid_sdmx_arrivals(arrivals: DataFrame) -> DataFrame:
    """Return the rows that `sdmx_history` rejects, with the fields that failed to parse."""
    invalid_df = parse_sdmx_arrivals(arrivals).filter(isnotnull("failed_field"))
    return invalid_df.select(*arrivals.columns, "failed_field")
