"""Tables that summarize a measure by month or across panels."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    expr,
    first,
    isnotnull,
    least,
    lit,
    percentile_approx,
)

from tidemark.operators.joins import join_summary, search_sorted
from tidemark.operators.windows import ordered_window

BANDS = {"p05": 0.05, "p50": 0.5, "p95": 0.95}

_MONTHS = range(1, 13)

# Approximate quantiles have a relative rank error of at most 1 / _SKETCH_ACCURACY.
_SKETCH_ACCURACY = 1000
_GRID_CELLS = 256


def monthly_means(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Compute `n_dates`, `mean` and `change_from_prior_year` for each month with non-null values."""
    year = F.year("obs_date").alias("obs_year")
    month = F.month("obs_date").alias("obs_month")
    monthly_stats = (
        df.filter(isnotnull(column))
        .groupBy(*keys, year, month)
        .agg(count("*").alias("n_dates"), avg(column).alias("mean"))
    )
    prior_year_window = ordered_window([*keys, "obs_month"], "obs_year").rangeBetween(
        -1, -1
    )
    yoy_change = col("mean") - first("mean").over(prior_year_window)
    return monthly_stats.withColumn("change_from_prior_year", yoy_change)


def year_by_month(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Pivot the monthly means of `column` into `m01` to `m12`, with one row per key and year."""
    means = [
        expr(f"avg(if(month(obs_date) = {month}, {column}, null)) m{month:02d}")
        for month in _MONTHS
    ]
    return df.groupBy(*keys, F.year("obs_date").alias("obs_year")).agg(*means)


def quantile_bands(df: DataFrame, column: str) -> DataFrame:
    """Compute approximate quantiles across panels per date, and the exact `n_panels` with a value."""
    quantiles = percentile_approx(column, list(BANDS.values()), _SKETCH_ACCURACY)
    daily_stats = (
        df.filter(isnotnull(column))
        .groupBy("obs_date")
        .agg(count("*").alias("n_panels"), quantiles.alias("bands"))
    )
    band_cols = [col("bands")[index].alias(name) for index, name in enumerate(BANDS)]
    return daily_stats.select("obs_date", "n_panels", *band_cols)


def with_history_percentile(
    df: DataFrame, keys: Sequence[str], column: str
) -> DataFrame:
    """Add the key's exact `n_rows` and `history_pct`, the value's mid-rank to within 0.005.

    To avoid a sort, each key gets a grid of approximate quantiles. Two binary searches count the
    grid points `<` and `<=` each value, and averaging the counts handles heavily tied values.
    """
    probabilities = ",".join(str(k / _GRID_CELLS) for k in range(1, _GRID_CELLS))
    quantile_grid = percentile_approx(
        column, expr(f"array({probabilities})"), _SKETCH_ACCURACY
    )
    sketches = df.groupBy(*keys).agg(
        count("*").alias("n_rows"), quantile_grid.alias("_grid")
    )
    with_grid = join_summary(df, sketches, keys, _GRID_CELLS)
    for name, comparison in (("_below", "<"), ("_upto", "<=")):
        with_grid = search_sorted(
            with_grid, name, "_grid", comparison, column, _GRID_CELLS - 1
        )
    rank_fraction = (col("_below") + col("_upto") + 1) / (2 * _GRID_CELLS)
    mid_rank = least(rank_fraction + 0.5 / col("n_rows"), lit(1.0))
    return with_grid.select(*df.columns, "n_rows", mid_rank.alias("history_pct"))
