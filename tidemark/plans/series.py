"""Jobs that apply the transformations behind the liquidity tables to every stored FRED series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators import liquidity
from tidemark.operators.align import align_on_panel_calendar
from tidemark.operators.rolling import (
    WINDOW_LENGTHS,
    rolling_mean,
    rolling_pct_rank,
    rolling_std,
    rolling_zscore,
    with_rolling,
)
from tidemark.operators.windows import (
    DAY_LAG_ROWS,
    WEEK_LAG_ROWS,
    pct_change,
    row_diff,
    with_changes,
)
from tidemark.plans.workspace import Workspace
from tidemark.sources.fred import SERIES_KEY

VALUE_CHANGES = {
    f"{name}_{offset}": change_fn("obs_value", offset)
    for name, change_fn in (("change", row_diff), ("ratio_change", pct_change))
    for offset in (DAY_LAG_ROWS, WEEK_LAG_ROWS)
}
VALUE_PERCENTILES = {
    f"pct{length}": rolling_pct_rank("obs_value", length) for length in WINDOW_LENGTHS
}
VALUE_MOMENTS = {
    f"{name}{length}": stat_fn("obs_value", length)
    for length in WINDOW_LENGTHS
    for name, stat_fn in (
        ("mean", rolling_mean),
        ("std", rolling_std),
        ("z", rolling_zscore),
    )
}


def normalize_units(
    spark: SparkSession, input_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Rescale every series to millions using the units in its metadata."""
    workspace = Workspace(spark, input_dir, lake_root)
    return liquidity.normalize_units(workspace.history(), workspace.units())


def align_series(
    spark: SparkSession, input_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Forward-fill each panel's series onto a shared calendar and add the age of each value."""
    return align_on_panel_calendar(Workspace(spark, input_dir, lake_root).history())


def series_changes(
    spark: SparkSession, input_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Compute each series' absolute and relative changes over one and seven observations."""
    history = Workspace(spark, input_dir, lake_root).history()
    return with_changes(history, SERIES_KEY, "obs_date", VALUE_CHANGES)


def series_rolling_zscores(
    spark: SparkSession, input_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Compute each series' rolling mean, standard deviation and z-score over 90 and 252 rows."""
    history = Workspace(spark, input_dir, lake_root).history()
    return with_rolling(history, SERIES_KEY, "obs_date", VALUE_MOMENTS)


def series_rolling_percentiles(
    spark: SparkSession, input_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Compute each series' rolling percentile rank over 90 and 252 rows."""
    history = Workspace(spark, input_dir, lake_root).history()
    return with_rolling(history, SERIES_KEY, "obs_date", VALUE_PERCENTILES)
