"""Tests for ordered-row operators against pandas, with and without slicing."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from tests.support import settings
from tidemark.operators.slices import (
    SLICE_COLUMN,
    SLICE_ROWS_SETTING,
    Slices,
    forward_fill_across_slices,
    apply_with_lookback,
    find_runs,
)
from tidemark.operators.windows import (
    get_latest_rows,
    pct_change,
    row_diff,
    with_changes,
)

LENGTH = 40
SIZES = {"hot": 1500, "medium": 200, "short": LENGTH, "single": 1}
SLICE_ROWS = {"uncut": 10_000, "shorter than a window": 16, "longer than a window": 160}


@pytest.fixture(scope="module")
def series():
    """Irregular time series with ties, zeros, a constant run, and leading and interior gaps."""
    rng = np.random.default_rng(1)
    keys = np.repeat(list(SIZES), list(SIZES.values()))
    values = rng.integers(-3, 4, len(keys)).astype(float)
    values[100:160] = 2.0
    values[400:800] = values[900] = values[1500:1540] = np.nan
    times = np.cumsum(rng.integers(1, 1000, len(keys)) ** 3)
    return pd.DataFrame({"key": keys, "time": times, "value": values})


@pytest.fixture(scope="module")
def rows(spark, series):
    shuffled_pdf = series.sample(frac=1, random_state=0)
    return spark.createDataFrame(
        pa.Table.from_pandas(shuffled_pdf, preserve_index=False)
    )


@pytest.fixture(scope="module", params=SLICE_ROWS)
def slices(request, spark, rows):
    with settings(spark, {SLICE_ROWS_SETTING: SLICE_ROWS[request.param]}):
        slices = Slices.of(rows, ["key"], "time")
    assert (slices.cuts is None) == (request.param == "uncut")
    return slices


def assert_columns_close(actual, order="time", **expected):
    actual = actual.toPandas().sort_values(order)
    for column, values in expected.items():
        np.testing.assert_allclose(
            actual[column], values, rtol=0, atol=1e-9, err_msg=column
        )


def test_diff_and_pct_change_use_row_offsets(series, rows, slices):
    changes = {"diff": row_diff("value", 7), "ratio": pct_change("value", 1)}
    result_df = apply_with_lookback(
        rows, slices, 7, lambda df, keys: with_changes(df, keys, "time", changes)
    )
    values_by_key = series.groupby("key").value
    expected_ratio = (series.value / values_by_key.shift() - 1).replace(
        [np.inf, -np.inf], np.nan
    )
    assert_columns_close(result_df, diff=values_by_key.diff(7), ratio=expected_ratio)


def test_forward_fill_spans_multiple_all_null_slices(series, rows, slices):
    filled_df = forward_fill_across_slices(rows, slices, ["value"])
    assert_columns_close(filled_df, value=series.groupby("key").value.ffill())


def test_series_without_partition_keys_is_sliced(spark, series, rows):
    with settings(spark, {SLICE_ROWS_SETTING: 100}):
        slices = Slices.of(rows, [], "time")
    assert slices.most_slices > 5
    assert_columns_close(
        forward_fill_across_slices(rows, slices, ["value"]), value=series.value.ffill()
    )


def test_runs_continue_across_slice_boundaries(series, rows, slices):
    states_pdf = series.assign(state=(series.value.fillna(9) > 0).astype(int))
    is_run_start = states_pdf.state != states_pdf.groupby("key").state.shift()
    expected = (
        states_pdf.assign(run_no=is_run_start.groupby(states_pdf.key).cumsum())
        .groupby(["key", "run_no", "state"], as_index=False)
        .time.agg(started_at="min", ended_at="max", n_rows="size")
    )
    expected["next_value"] = expected.groupby("key").state.shift(-1)
    runs_df = find_runs(
        rows.selectExpr("*", "int(ifnull(value, 9) > 0) as state"), slices, "state"
    )
    assert_columns_close(runs_df, "started_at", **expected.drop(columns="key"))


def test_slices_stay_balanced_with_duplicate_timestamps(spark):
    unique_df = spark.range(30_000).selectExpr("id % 50 = 0 as key", "id * id as time")
    duplicates_df = spark.range(15_000).selectExpr("false as key", "1L as time")
    with settings(spark, {SLICE_ROWS_SETTING: 1000}):
        slices = Slices.of(unique_df.union(duplicates_df), ["key"], "time")
    slice_sizes = (
        slices.assign(unique_df).groupBy("key", SLICE_COLUMN).count().toPandas()
    )
    assert slice_sizes.key.sum() == 1
    assert len(slice_sizes) > 20 and slice_sizes["count"].max() < 2500


def test_latest_rows_are_ranked_newest_first(series, rows):
    latest_pdf = series.groupby("key").tail(3)
    recency = latest_pdf.groupby("key").cumcount(ascending=False) + 1
    assert_columns_close(
        get_latest_rows(rows, ["key"], "time", 3), time=latest_pdf.time, recency=recency
    )
