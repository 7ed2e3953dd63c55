"""Tests that compare SQL-expressible jobs against reference queries run in DuckDB."""

import numpy as np
import pytest

from tests.support import assert_tables_equal, run_duckdb_sql
from tidemark.operators.slices import SLICE_ROWS_SETTING
from tidemark.operators.summaries import BANDS
from tidemark.plans import (
    builds_sql,
    intraday,
    intraday_sql,
    reports,
)


def test_approx_history_percentiles_are_within_tolerance_and_monotonic(spark, inputs):
    estimates = intraday.approx_history_percentiles(spark, inputs).toArrow()
    assert_tables_equal(
        estimates,
        run_duckdb_sql(intraday_sql.EXACT_HISTORY_PERCENTILES, inputs),
        tolerance=0.005,
    )
    for _, series_pdf in estimates.to_pandas().groupby("series_id"):
        pct_by_value = series_pdf.groupby("obs_value").history_pct
        assert (
            pct_by_value.nunique().max() == 1
            and pct_by_value.first().is_monotonic_increasing
        )


def test_approx_liquidity_bands_are_observed_values_within_rank_tolerance(
    spark, inputs
):
    net_liquidity_pdf = (
        run_duckdb_sql(builds_sql.NET_LIQUIDITY, inputs)
        .to_pandas()
        .set_index("obs_date")
    )
    values_by_date = (
        net_liquidity_pdf.net_liquidity_usa_millions.dropna().groupby(level=0).agg(list)
    )
    bands = reports.approx_liquidity_bands(spark, inputs).collect()
    assert len(bands) == len(values_by_date)
    for row in bands:
        sorted_values = np.sort(values_by_date[row.obs_date])
        assert row.n_panels == len(sorted_values)
        for column, quantile in BANDS.items():
            ranks = np.flatnonzero(sorted_values == row[column]) + 1
            assert (
                abs(ranks - quantile * len(sorted_values)).min()
                <= 0.01 * len(sorted_values) + 1
            )
