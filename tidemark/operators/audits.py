"""Audits of the liquidity tables' sensitivity to revisions, calendars and exchange rate choice."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    datediff,
    explode,
    expr,
    inline,
    isnotnull,
    isnull,
    lit,
    max_by,
    struct,
    when,
)

from tidemark.functions.numbers import finite
from tidemark.operators.align import align_asof, align_outer, pivot_last
from tidemark.operators.history import quote_history, filter_valid_rows
from tidemark.operators.liquidity import (
    ASSET_SERIES,
    BALANCE_SERIES,
    PANEL_KEY,
    RATE_SERIES,
    REQUIRED_SERIES,
    net_balance,
    with_assets_in_usd,
    with_balance_multipliers,
)
from tidemark.operators.windows import forward_fill

# A series is stale once its age exceeds this multiple of its mean gap between observations.
STALE_AFTER_GAPS = 5


def latest_quarter_starts(observations: DataFrame, n_quarters: int = 4) -> list[date]:
    """Return the last `n_quarters` quarter start dates on or before the latest load."""
    latest_load_date = (
        observations.agg(F.max("loaded_at").cast("date")).first()[0] or date.today()
    )
    quarter_index = latest_load_date.year * 4 + (latest_load_date.month - 1) // 3
    return [
        date(q // 4, q % 4 * 3 + 1, 1)
        for q in range(quarter_index, quarter_index - n_quarters, -1)
    ]


def _any_present(columns: Iterable[str]) -> Column:
    return isnotnull(coalesce(*columns))


def _all_present(columns: Iterable[str]) -> Column:
    return expr(" and ".join(f"`{name}` is not null" for name in columns))


def net_liquidity_vintages(
    observations: DataFrame, units: DataFrame, vintages: Sequence[date]
) -> DataFrame:
    """Compare net liquidity from the rows loaded before each vintage date with its current value.

    The vintages are pivoted into columns, so the observations are read and shuffled once
    regardless of the number of vintages.
    """
    series_id = col("series_id")
    load_date = col("loaded_at").cast("date")
    current_filters = {
        name: series_id == fred_id for name, fred_id in BALANCE_SERIES.items()
    }
    vintage_cols = {
        day: {f"{name}_{day:%Y%m%d}": name for name in current_filters}
        for day in vintages
    }
    pivot_filters = current_filters | {
        column: current_filters[name] & (load_date < day)
        for day, columns in vintage_cols.items()
        for column, name in columns.items()
    }
    balances = filter_valid_rows(
        observations.filter(series_id.isin(*BALANCE_SERIES.values()))
    )
    pivoted = pivot_last(
        balances, [*PANEL_KEY, "obs_date"], pivot_filters, "obs_id"
    ).withColumn("observed", array(*map(_any_present, vintage_cols.values())))
    filled = with_balance_multipliers(
        forward_fill(pivoted, PANEL_KEY, "obs_date", list(pivot_filters)), units
    )

    def to_millions(column: str, name: str) -> Column:
        return (col(column) * col(f"{name}_multiplier")).alias(name)

    vintage_structs = [
        struct(
            lit(day).alias("vintage_date"),
            (col("observed")[index] & _all_present(columns)).alias("on_calendar"),
            *(to_millions(column, name) for column, name in columns.items()),
        )
        for index, (day, columns) in enumerate(vintage_cols.items())
    ]
    with_current_value = filled.select(
        *PANEL_KEY,
        "obs_date",
        array(*vintage_structs).alias("as_known"),
        *(to_millions(name, name) for name in current_filters),
    ).select(*PANEL_KEY, "obs_date", "as_known", net_balance().alias("current_value"))
    comparison = (
        with_current_value.select("*", inline("as_known"))
        .filter("on_calendar")
        .select(
            "vintage_date",
            *PANEL_KEY,
            "obs_date",
            net_balance().alias("known_value"),
            "current_value",
        )
    )
    return comparison.withColumn(
        "revision", finite(col("current_value") - col("known_value"))
    )


def find_unmatched_dates(observations: DataFrame) -> DataFrame:
    """Return the dates found in only one of the two silver tables. The feature table drops these."""
    series_by_table = {
        "net_liquidity": BALANCE_SERIES,
        "central_bank_assets": ASSET_SERIES,
    }
    series = BALANCE_SERIES | ASSET_SERIES
    aligned = align_outer(observations, PANEL_KEY, series).withColumns(
        {table: _any_present(columns) for table, columns in series_by_table.items()}
    )
    flagged = forward_fill(aligned, PANEL_KEY, "obs_date", list(series)).withColumns(
        {
            table: col(table) & _all_present(columns)
            for table, columns in series_by_table.items()
        }
    )
    only_in = coalesce(*(when(col(table), table) for table in series_by_table))
    unmatched = flagged.filter("net_liquidity != central_bank_assets")
    return unmatched.select(*PANEL_KEY, "obs_date", only_in.alias("only_in"))


def input_staleness(
    observations: DataFrame, expected_panels: DataFrame, as_of: date | None = None
) -> DataFrame:
    """Return the age and freshness `status` of each panel's required series on the `as_of` date.

    `as_of` defaults to the latest date on which any series has a value, so a panel that has stopped
    updating entirely is also detected. Covers `expected_panels` and every panel in `observations`.
    """

    def build_date_stats(series_id: str) -> Column:
        dates = f"if({series_id} is null, null, obs_date)"
        mean_gap = (
            f"try_divide(datediff(max({dates}), min({dates})), count({series_id}) - 1)"
        )
        return expr(
            f"struct('{series_id}' series_id, max({dates}) last_date, {mean_gap} mean_gap_days)"
        )

    as_of_date = lit(
        as_of or filter_valid_rows(observations).agg(F.max("obs_date")).first()[0]
    ).cast("date")
    observations_to_date = observations.filter(col("obs_date") <= as_of_date)
    panels = (
        observations.select(*PANEL_KEY)
        .union(expected_panels.select(*PANEL_KEY))
        .distinct()
    )
    series_ages = (
        align_outer(
            observations_to_date, PANEL_KEY, {name: name for name in REQUIRED_SERIES}
        )
        .unionByName(panels, allowMissingColumns=True)
        .groupBy(*PANEL_KEY)
        .agg(array(*map(build_date_stats, REQUIRED_SERIES)).alias("all"))
        .select(*PANEL_KEY, inline("all"))
        .withColumn("age_days", datediff(as_of_date, "last_date"))
    )
    is_stale = expr(f"age_days > {STALE_AFTER_GAPS} * ifnull(mean_gap_days, 1)")
    status = (
        when(isnull("last_date"), "missing")
        .when(is_stale, "stale")
        .otherwise("current")
    )
    return series_ages.withColumn("status", status)


def closing_rates(quotes: DataFrame, dates: DataFrame) -> DataFrame:
    """Return both end-of-day exchange rates, forward-filled, for at least the given dates."""
    series_id = col("series_id")
    rate_ids = list(RATE_SERIES.values())
    daily_closes = (
        quote_history(quotes.filter(series_id.isin(*rate_ids)))
        .groupBy("series_id", col("quoted_at").cast("date").alias("obs_date"))
        .agg(max_by("obs_value", "quoted_at").alias("obs_value"))
    )
    date_spine = (
        dates.select("obs_date")
        .distinct()
        .withColumn("series_id", explode(lit(rate_ids)))
    )
    joined = date_spine.join(daily_closes, ["series_id", "obs_date"], "full")
    filled = forward_fill(joined, ["series_id"], "obs_date", ["obs_value"])
    close_series = {f"close_{name}": rate_id for name, rate_id in RATE_SERIES.items()}
    return align_outer(filled, [], close_series, arrival="obs_date").dropna()


def assets_at_close(observations: DataFrame, quotes: DataFrame) -> DataFrame:
    """Return total central bank assets at the daily rates and at the intraday closing rates."""
    close_cols = [f"close_{name}" for name in RATE_SERIES]
    # Safe to broadcast: there is one row per day, regardless of input size.
    rates = broadcast(closing_rates(quotes, observations))
    assets = align_asof(observations, PANEL_KEY, ASSET_SERIES).join(rates, "obs_date")
    assets = with_assets_in_usd(assets, "assets_at_daily_rate", *RATE_SERIES)
    assets = with_assets_in_usd(assets, "assets_at_close", *close_cols)
    return assets.select(
        *PANEL_KEY, "obs_date", *close_cols, "assets_at_daily_rate", "assets_at_close"
    )
