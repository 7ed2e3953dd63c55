"""Test the liquidity tables against worked examples."""

from math import nan

import pytest
from pyspark.sql.functions import explode, lit

from tests.support import day, make_input_table, collect_sorted_rows
from tidemark.operators import liquidity
from tidemark.operators.align import align_on_panel_calendar, align_outer
from tidemark.operators.attribution import currency_contributions
from tidemark.operators.calendars import count_dates
from tidemark.operators.history import (
    compact_arrivals,
    deduplicate_arrivals,
    fred_history,
)

REPOS = {
    2: 0.5,
    3: 0.75,
    4: 0.5,
    5: nan,
    8: 0.25,
    9: 0.5,
    10: 1,
    11: 0.75,
    12: 0.5,
    16: 0.25,
}
BALANCES = {
    "WALCL": {3: 7000, 10: 7100},
    "WTREGEN": {3: 700, 10: 650},
    "RRPONTSYD": REPOS,
}
ASSETS = {
    "WALCL": {1: 7000, 40: 7100},
    "ECBASSETSW": {1: 6000},
    "JPNASSETS": {1: 7500},
    "DEXUSEU": {2: 1.25, 41: 1.5},
    "DEXJPUS": {2: 150, 3: 0, 4: 150},
}


def create_observations_df(spark, *batches):
    """Create observations from `{series_id: {day: value}}` batches given in arrival order."""
    rows = [
        {
            "panel_id": 1,
            "series_id": series_id,
            "obs_date": day(n),
            "obs_value": value,
            "obs_id": batch_index,
        }
        for batch_index, batch in enumerate(batches)
        for series_id, values in batch.items()
        for n, value in values.items()
    ]
    return spark.createDataFrame(make_input_table("fred_observations", rows))


@pytest.mark.parametrize("keys", [("panel_id",), ()])
def test_net_liquidity_converts_units_and_lags_by_rows_not_days(spark, keys):
    units_df = spark.sql(
        "select 1L as panel_id, 'RRPONTSYD' as series_id, 1000D as multiplier"
    )
    net_df = liquidity.net_liquidity(
        create_observations_df(spark, BALANCES), units_df, keys
    )
    assert collect_sorted_rows(net_df, "obs_date", *net_df.columns[-3:]) == [
        (day(3), 5550, None, None),
        (day(4), 5800, 250, None),
        (day(8), 6050, 250, None),
        (day(9), 5800, -250, None),
        (day(10), 5450, -350, None),
        (day(11), 5700, 250, None),
        (day(12), 5950, 250, None),
        (day(16), 6200, 250, 650),
    ]


def test_raw_net_liquidity_does_not_convert_units(spark):
    raw_df = liquidity.net_liquidity_raw(create_observations_df(spark, BALANCES))
    assert collect_sorted_rows(raw_df, "obs_date", "net_liquidity_usa")[0] == (
        day(3),
        6299.25,
    )


def test_forward_filled_assets_are_converted_at_daily_fx_rates(spark):
    assets_df = liquidity.central_bank_assets(create_observations_df(spark, ASSETS))
    assert collect_sorted_rows(assets_df, *assets_df.columns[1:7]) == [
        (day(2), 7000, 7500, 5000, 19500, None),
        (day(3), 7000, 7500, None, None, None),
        (day(4), 7000, 7500, 5000, 19500, None),
        (day(40), 7100, 7500, 5000, 19600, 100),
        (day(41), 7100, 9000, 5000, 21100, 1500),
    ]


def test_monthly_change_decomposes_into_balance_sheet_and_fx_effects(spark):
    assert collect_sorted_rows(
        currency_contributions(create_observations_df(spark, ASSETS))
    ) == [
        (1, day(4), None, None, None),
        (1, day(41), 1600, 100, 1500),
    ]


def test_align_outer_uses_latest_valid_revision(spark):
    observations_df = create_observations_df(
        spark, {"A": {1: 1, 2: 1}, "B": {3: 5}, "a": {4: 9}}, {"A": {1: 2, 2: nan}}
    )
    aligned_df = align_outer(observations_df, [], {"first": "A", "second": "B"})
    assert collect_sorted_rows(aligned_df) == [
        (day(1), 2, None),
        (day(2), 1, None),
        (day(3), None, 5),
    ]


def test_discontinued_series_is_forward_filled_to_end_of_panel_calendar(spark):
    history_df = fred_history(
        create_observations_df(spark, {"A": {1: 1}, "B": {31: 2, 400: 3}})
    )
    assert collect_sorted_rows(
        align_on_panel_calendar(history_df).drop("panel_id")
    ) == [
        ("A", day(1), 1, 0, False),
        ("A", day(31), 1, 30, True),
        ("A", day(400), 1, 399, True),
        ("B", day(31), 2, 0, True),
        ("B", day(400), 3, 0, True),
    ]


def test_compaction_is_idempotent(spark):
    observations_df = create_observations_df(
        spark, {"A": {1: 1, 2: 1}}, {"A": {1: 2}}, {"A": {1: nan}}
    )
    deduplicated_df = deduplicate_arrivals(
        observations_df.union(observations_df), observations_df.limit(0)
    )
    compacted_df = compact_arrivals(deduplicated_df)
    assert collect_sorted_rows(compacted_df, "obs_date", "obs_value", "versions") == [
        (day(1), 2, 2),
        (day(2), 1, 1),
    ]
    reprocessed_df = deduplicate_arrivals(
        compacted_df, deduplicated_df.drop("obs_value", "loaded_at")
    )
    assert collect_sorted_rows(compact_arrivals(reprocessed_df)) == collect_sorted_rows(
        compacted_df
    )


def test_counts_distinct_dates_per_series_before_and_after_unix_epoch(spark):
    dates_df = spark.range(-200, 200).selectExpr(
        "1 as entry", "date_from_unix_date(id) as obs_date"
    )
    observations_df = dates_df.withColumn("series", explode(lit(["A", "A", "B"])))
    assert collect_sorted_rows(
        count_dates(observations_df, ["entry", "series"], ["entry"])
    ) == [(1, 800)]
