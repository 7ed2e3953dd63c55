"""Time series jobs for high-frequency quotes, where a single series is too large for one node."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, when

from tidemark.functions.numbers import finite, is_finite
from tidemark.operators.align import align_asof, pivot_last
from tidemark.operators.history import QUOTE_KEY, quote_history
from tidemark.operators.liquidity import RATE_SERIES
from tidemark.operators.rolling import WINDOW_LENGTHS, rolling_zscore, with_rolling
from tidemark.operators.slices import (
    Slices,
    forward_fill_across_slices,
    apply_with_lookback,
)
from tidemark.operators.summaries import with_history_percentile
from tidemark.operators.windows import (
    DAY_LAG_ROWS,
    WEEK_LAG_ROWS,
    row_diff,
    with_changes,
)
from tidemark.plans.series import VALUE_CHANGES, VALUE_PERCENTILES
from tidemark.sources.inputs import InputReader

_SERIES_KEY = ["series_id"]
_TIME_COLUMN = "quoted_at"


def _read_quote_arrivals(spark: SparkSession, input_dir: str) -> DataFrame:
    return InputReader(spark, input_dir).read("intraday_quotes")


def _apply_to_quote_history(
    raw_quotes: DataFrame,
    lookback_rows: int,
    transform: Callable[[DataFrame, Sequence[str]], DataFrame],
) -> DataFrame:
    slices = Slices.of(
        raw_quotes, _SERIES_KEY, _TIME_COLUMN, seam_rows=2 * lookback_rows
    )
    return apply_with_lookback(
        quote_history(raw_quotes), slices, lookback_rows, transform
    )


def intraday_forward_fill(spark: SparkSession, input_dir: str) -> DataFrame:
    """Forward-fill timestamps that have no valid quote with the series' last valid quote."""
    raw_quotes = _read_quote_arrivals(spark, input_dir)
    deduplicated_quotes = pivot_last(
        raw_quotes.filter(isnotnull(_TIME_COLUMN)),
        QUOTE_KEY,
        {"filled_value": is_finite("obs_value")},
        "quote_id",
    ).withColumn("filled_from", when(isnotnull("filled_value"), col(_TIME_COLUMN)))
    slices = Slices.of(raw_quotes, _SERIES_KEY, _TIME_COLUMN)
    return forward_fill_across_slices(
        deduplicated_quotes, slices, ["filled_value", "filled_from"]
    )


def intraday_changes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each quote's absolute and relative changes at lags of one and seven quotes."""
    return _apply_to_quote_history(
        _read_quote_arrivals(spark, input_dir),
        WEEK_LAG_ROWS,
        lambda quotes, keys: with_changes(quotes, keys, _TIME_COLUMN, VALUE_CHANGES),
    )


def intraday_rolling_zscores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute rolling z-scores of quote levels and first differences over 90 and 252 quotes."""
    zscores = {
        f"{prefix}z{length}": rolling_zscore(column, length)
        for prefix, column in (("", "obs_value"), ("d1_", "change"))
        for length in WINDOW_LENGTHS
    }

    def add_zscores(quotes: DataFrame, keys: Sequence[str]) -> DataFrame:
        quote_changes = with_changes(
            quotes, keys, _TIME_COLUMN, {"change": row_diff("obs_value", DAY_LAG_ROWS)}
        )
        return with_rolling(quote_changes, keys, _TIME_COLUMN, zscores).drop("change")

    return _apply_to_quote_history(
        _read_quote_arrivals(spark, input_dir),
        max(WINDOW_LENGTHS) - 1 + DAY_LAG_ROWS,
        add_zscores,
    )


def intraday_rolling_percentiles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each quote's percentile rank within its series' trailing 90 and 252 quotes."""
    return _apply_to_quote_history(
        _read_quote_arrivals(spark, input_dir),
        max(WINDOW_LENGTHS) - 1,
        lambda quotes, keys: with_rolling(
            quotes, keys, _TIME_COLUMN, VALUE_PERCENTILES
        ),
    )


def intraday_align_rates(spark: SparkSession, input_dir: str) -> DataFrame:
    """As-of join the EUR and JPY rates on the union of their timestamps and add the cross rate."""
    rates = _read_quote_arrivals(spark, input_dir).filter(
        col("series_id").isin(*RATE_SERIES.values())
    )
    aligned = align_asof(
        rates,
        [],
        RATE_SERIES,
        _TIME_COLUMN,
        "quote_id",
        Slices.of(rates, [], _TIME_COLUMN),
    )
    return aligned.withColumn(
        "jpy_per_eur", finite(col("usd_per_eur") * col("jpy_per_usd"))
    )


def approx_history_percentiles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Approximate each quote's percentile rank over its series' full history without sorting."""
    quotes = quote_history(_read_quote_arrivals(spark, input_dir))
    ranked = with_history_percentile(quotes, _SERIES_KEY, "obs_value")
    return ranked.withColumnRenamed("n_rows", "n_quotes")
