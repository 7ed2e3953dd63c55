"""Tests for reports, using small synthetic inputs and hand-calculated expected values."""

import json
from datetime import date, datetime

import pytest

from tests.support import day, collect_sorted_rows, write_inputs
from tidemark.plans import reports

# Days 31, 60 and 397 are the month ends of January 2024, February 2024 and January 2025.
BALANCES = {
    "WALCL": {10: 100, 31: 120, 60: 150, 397: 200},
    "RRPONTSYD": {10: 0.01, 60: 0.02},
    "WTREGEN": {10: 20, 60: 15},
}
ASSETS = {
    "WALCL": {1: 7000, 2: 7000, 3: 7000},
    "ECBASSETSW": {1: 6000},
    "JPNASSETS": {1: 7500},
    "DEXUSEU": {1: 1.25},
    "DEXJPUS": {1: 150},
}
REPOS_IN_BILLIONS = {
    "panel_id": 1,
    "series_id": "RRPONTSYD",
    "response_id": 1,
    "http_status": 200,
    "payload": json.dumps({"seriess": [{"units": "Billions"}]}),
}


def observations(
    values_by_series, panel_id=1, obs_id=1, loaded_at=datetime(2024, 3, 31)
):
    common_fields = {"panel_id": panel_id, "obs_id": obs_id, "loaded_at": loaded_at}
    return [
        common_fields
        | {"series_id": series_id, "obs_date": day(day_number), "obs_value": value}
        for series_id, values_by_day in values_by_series.items()
        for day_number, value in values_by_day.items()
    ]


@pytest.fixture
def given(tmp_path):
    def write(rows, **tables):
        tables |= {"fred_observations": rows, "fred_metadata": [REPOS_IN_BILLIONS]}
        return write_inputs(tmp_path, **tables)

    return write


def test_monthly_reports_average_net_liquidity_levels_70_90_115_165(spark, given):
    input_dir = given(observations(BALANCES))
    assert collect_sorted_rows(reports.monthly_seasonality(spark, input_dir)) == [
        (1, 2024, 1, 2, 80, None),
        (1, 2024, 2, 1, 115, None),
        (1, 2025, 1, 1, 165, 85),
    ]
    assert collect_sorted_rows(reports.monthly_heatmap(spark, input_dir)) == [
        (1, 2024, 80, 115, *[None] * 10),
        (1, 2025, 165, *[None] * 11),
    ]


def test_contributions_are_signed_balance_changes(spark, given):
    assert collect_sorted_rows(
        reports.net_liquidity_contributions(spark, given(observations(BALANCES)))
    ) == [
        (1, day(31), None, None, None, None),
        (1, day(60), 25, 30, -10, 5),
        (1, day(397), 50, 50, 0, 0),
    ]


def test_vintage_uses_only_rows_loaded_before_vintage_date(spark, given):
    initial = observations(
        {series_id: {10: values[10]} for series_id, values in BALANCES.items()}
    )
    revised = observations(
        {"WALCL": {10: 104}}, obs_id=2, loaded_at=datetime(2024, 4, 1)
    )
    late = observations(
        {"WTREGEN": {10: 21, 11: 30}}, obs_id=3, loaded_at=datetime(2024, 7, 2)
    )
    assert collect_sorted_rows(
        reports.net_liquidity_vintages(spark, given(initial + revised + late))
    ) == [
        (date(2024, 4, 1), 1, day(10), 70, 73, 3),
        (date(2024, 7, 1), 1, day(10), 74, 73, -1),
    ]


def test_assets_are_revalued_at_latest_quote_as_of_each_day(spark, given):
    rates_by_series = {
        "DEXUSEU": {(1, 9): 9, (2, 9): 2, (2, 17): 1.5},
        "DEXJPUS": {(2, 9): 125, (3, 0): 100},
    }
    quotes = [
        {
            "quote_id": 1,
            "series_id": series_id,
            "quoted_at": datetime(2024, 1, *day_and_hour),
            "obs_value": rate,
        }
        for series_id, rates in rates_by_series.items()
        for day_and_hour, rate in rates.items()
    ]
    input_dir = given(observations(ASSETS), intraday_quotes=quotes)
    assert collect_sorted_rows(reports.revalue_assets_at_close(spark, input_dir)) == [
        (1, day(2), 1.5, 125, 7000 + 7500 + 5000, 7000 + 9000 + 6000),
        (1, day(3), 1.5, 100, 7000 + 7500 + 5000, 7000 + 9000 + 7500),
    ]


def test_stale_inputs_flags_stale_series_stale_panels_and_missing_panels(spark, given):
    current = dict.fromkeys(range(2, 101, 7), 1)
    stale = {2: 1, 9: 1, 16: 1}
    rows = observations({"WALCL": current, "WTREGEN": stale}) + observations(
        {"WALCL": stale}, 2
    )
    input_dir = given(rows, fred_catalog=[{"panel_id": 3, "series_id": "OTHER"}])

    audit_df = reports.stale_inputs(spark, input_dir)
    assert collect_sorted_rows(audit_df.filter("status != 'missing'")) == [
        (1, "WALCL", day(100), 7, 0, "current"),
        (1, "WTREGEN", day(16), 7, 84, "stale"),
        (2, "WALCL", day(16), 7, 84, "stale"),
    ]
    missing_counts_df = (
        audit_df.filter("status = 'missing'").groupBy("panel_id").count()
    )
    assert collect_sorted_rows(missing_counts_df) == [(1, 5), (2, 6), (3, 7)]
    earlier_audit_df = reports.stale_inputs(spark, input_dir, as_of=day(20)).dropna()
    assert (
        collect_sorted_rows(earlier_audit_df, "last_date", "age_days", "status")
        == [(day(16), 4, "current")] * 3
    )
