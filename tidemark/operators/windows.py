"""Window operators over the ordered rows of each key. Offsets count rows, not days.

Each key is sorted in a single task. This suits daily series, which have at most one row per day;
`operators.slices` runs the same operators on series of any length.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql.functions import col, desc, lag, last, row_number, try_divide

from tidemark.functions.numbers import finite

# Lag offsets shared by all change columns: the previous row, and seven rows earlier.
DAY_LAG_ROWS = 1
WEEK_LAG_ROWS = 7


def ordered_window(keys: Sequence[str], order_col: str) -> WindowSpec:
    """Return a window partitioned by `keys` and ordered by `order_col` ascending."""
    return Window.partitionBy(*keys).orderBy(order_col)


def forward_fill(
    df: DataFrame, keys: Sequence[str], order_col: str, columns: Sequence[str]
) -> DataFrame:
    """Fill nulls in `columns` with the last non-null value, without limit. Leading nulls remain."""
    window = ordered_window(keys, order_col).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return df.withColumns({name: last(name, True).over(window) for name in columns})


@dataclass(frozen=True)
class ChangeSpec:
    """An absolute or relative change in `column` over a lag of `offset` rows."""

    column: str
    offset: int
    relative: bool

    @property
    def earlier(self) -> str:
        return f"_{self.column}_lag_{self.offset}"


def row_diff(column: str, offset: int) -> ChangeSpec:
    """Specify an absolute change: the value minus the lagged value."""
    return ChangeSpec(column, offset, relative=False)


def pct_change(column: str, offset: int) -> ChangeSpec:
    """Specify a relative change: the value divided by the lagged value, minus 1."""
    return ChangeSpec(column, offset, relative=True)


def with_changes(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    changes: Mapping[str, ChangeSpec],
) -> DataFrame:
    """Add the named change columns. Each is null if there is no lagged row or no finite result."""
    window = ordered_window(keys, order_col)
    lag_cols = {
        spec.earlier: lag(spec.column, spec.offset).over(window)
        for spec in changes.values()
    }
    change_cols = {
        name: finite(
            try_divide(spec.column, spec.earlier) - 1
            if spec.relative
            else col(spec.column) - col(spec.earlier)
        )
        for name, spec in changes.items()
    }
    return df.withColumns(lag_cols).withColumns(change_cols).drop(*lag_cols)


def get_latest_rows(
    df: DataFrame, keys: Sequence[str], order_col: str, limit: int
) -> DataFrame:
    """Return the latest `limit` rows per key, with a one-based `recency` rank.

    Spark applies the limit in every task before the shuffle, so keys may be of any size.
    """
    window = Window.partitionBy(*keys).orderBy(desc(order_col))
    ranked = df.withColumn("recency", row_number().over(window))
    return ranked.filter(col("recency") <= limit)
