"""Window operations on series that are too long for one task.

Each long series is range-partitioned into slices with roughly equal row counts. Operators run
per key and slice, and results that cross a slice boundary are corrected using a few rows per
slice. The boundaries only affect parallelism: results are the same wherever they fall.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    expr,
    isnotnull,
    isnull,
    lag,
    last,
    lead,
    lit,
    max_by,
    min_by,
    row_number,
    size,
    sort_array,
    when,
)

from tidemark.operators.joins import (
    BYTES_PER_NUMBER,
    broadcast_if_small,
    left_join_lookup,
    search_sorted,
)
from tidemark.operators.windows import forward_fill, ordered_window
from tidemark.session import materialize_with_metrics

SLICE_COLUMN = "slice_no"
SLICE_COUNT_COLUMN = "n_slices"
SLICE_ROWS_SETTING = "spark.tidemark.sliceRows"

_DEFAULT_SLICE_ROWS = 8192
_SAMPLES_PER_SLICE = 16


def get_target_slice_rows(spark: SparkSession) -> int:
    """Return the target rows per slice. A series with fewer than twice as many is not split."""
    return int(spark.conf.get(SLICE_ROWS_SETTING, str(_DEFAULT_SLICE_ROWS)))


@dataclass(frozen=True)
class Slices:
    """The slice boundaries of each key along the `order` column.

    `cuts` has one row for each key that is large enough to split, and is None if no key is.
    """

    keys: tuple[str, ...]
    order: str
    total_rows: int
    length: int
    cuts: DataFrame | None = None
    most_slices: int = 1

    @classmethod
    def of(
        cls, rows: DataFrame, keys: Sequence[str], order_col: str, seam_rows: int = 1
    ) -> Slices:
        """Choose boundaries at regular positions in a sorted sample of each key's distinct times.

        Boundary correction later sends `seam_rows` rows from each of a key's slices to one task.
        To keep that task as small as a slice, slices grow with the square root of the largest key.
        """
        row_counts = rows.groupBy(*keys).count()
        total_rows, max_key_rows = (
            row_counts.agg(F.sum("count"), F.max("count")).fillna(0).first()
        )
        balanced_length = math.isqrt(max_key_rows * seam_rows)
        length = max(
            get_target_slice_rows(rows.sparkSession),
            balanced_length,
            _SAMPLES_PER_SLICE,
        )
        unsliced = cls(tuple(keys), order_col, total_rows, length)
        if max_key_rows <= length:
            return unsliced
        stride = _SAMPLES_PER_SLICE
        boundaries = (
            rows.filter(
                f"{order_col} is not null and pmod(xxhash64({order_col}), {length // stride}) = 0"
            )
            .groupBy(*keys)
            .agg(sort_array(collect_set(order_col)).alias("sample"))
            .filter(f"size(sample) >= {2 * stride}")
            .selectExpr(
                *keys, f"filter(sample, (time, i) -> (i + 1) % {stride} = 0) as _cuts"
            )
            .withColumn(SLICE_COUNT_COLUMN, size("_cuts") + 1)
        )
        metrics = F.max(SLICE_COUNT_COLUMN), F.sum(SLICE_COUNT_COLUMN)
        boundaries, (max_slices, total_slices) = materialize_with_metrics(
            boundaries, "cuts", *metrics
        )
        if not max_slices:
            return unsliced
        # Slices grow with the largest key, so if the boundaries are too big to broadcast, no key is hot.
        boundaries = broadcast_if_small(boundaries, total_slices * BYTES_PER_NUMBER)
        return replace(unsliced, cuts=boundaries, most_slices=max_slices)

    def assign(self, rows: DataFrame) -> DataFrame:
        """Add each row's zero-based `SLICE_COLUMN` and its key's `SLICE_COUNT_COLUMN`."""
        if self.cuts is None:
            return rows.withColumns({SLICE_COLUMN: lit(0), SLICE_COUNT_COLUMN: lit(1)})
        with_boundaries = left_join_lookup(rows, self.cuts, self.keys)
        sliced = search_sorted(
            with_boundaries,
            SLICE_COLUMN,
            "_cuts",
            "<=",
            self.order,
            self.most_slices - 1,
        )
        return sliced.select(*rows.columns, SLICE_COLUMN, SLICE_COUNT_COLUMN).fillna(
            {SLICE_COUNT_COLUMN: 1}
        )

    def spread(self, sliced: DataFrame) -> DataFrame:
        """Repartition by slice and key. Spark would otherwise reuse a partitioning by key alone."""
        return sliced.drop(SLICE_COUNT_COLUMN).repartition(SLICE_COLUMN, *self.keys)


def apply_with_lookback(
    rows: DataFrame,
    slices: Slices,
    lookback: int,
    operator: Callable[[DataFrame, Sequence[str]], DataFrame],
) -> DataFrame:
    """Apply `operator(rows, keys)`, which adds columns that depend on `lookback` preceding rows.

    Only the first `lookback` rows after a boundary depend on rows outside their slice. They are
    computed separately, from the `lookback` rows on either side of every boundary.
    """
    keys = slices.keys
    if slices.cuts is None:
        return operator(rows, keys)
    slice_window = ordered_window([SLICE_COLUMN, *keys], slices.order)
    follows_boundary = (row_number().over(slice_window) <= lookback) & expr(
        f"{SLICE_COLUMN} > 0"
    )
    near_slice_end = isnull(lead(slices.order, lookback).over(slice_window))
    flagged = slices.spread(slices.assign(rows)).withColumn(
        "_follows_cut", follows_boundary
    )
    boundary_rows = flagged.withColumn("_near_end", near_slice_end).filter(
        "_follows_cut or _near_end"
    )
    interior_results = operator(flagged, [SLICE_COLUMN, *keys]).filter(
        "not _follows_cut"
    )
    boundary_results = operator(boundary_rows.drop("_near_end"), keys).filter(
        "_follows_cut"
    )
    return interior_results.unionByName(boundary_results).drop(
        SLICE_COLUMN, "_follows_cut"
    )


def forward_fill_across_slices(
    rows: DataFrame, slices: Slices, columns: Sequence[str]
) -> DataFrame:
    """Forward-fill `columns` without limit. The order column must have no nulls.

    Each slice gets one seed row per column, holding that column's last value from earlier
    slices. Seed rows have a null order value, so they sort first.
    """
    keys, order_col = slices.keys, slices.order
    if slices.cuts is None:
        return forward_fill(rows, keys, order_col, columns)
    sliced = slices.assign(rows)
    last_values = sliced.groupBy(*keys, SLICE_COLUMN).agg(
        *(
            max_by(name, when(isnotnull(name), col(order_col))).alias(name)
            for name in columns
        )
    )
    preceding_window = ordered_window([*keys, "_column"], SLICE_COLUMN).rowsBetween(
        Window.unboundedPreceding, -1
    )
    seed_rows = last_values.withColumn("_column", explode(lit(list(columns)))).select(
        *keys,
        SLICE_COLUMN,
        *(
            when(col("_column") == name, last(name, True).over(preceding_window)).alias(
                name
            )
            for name in columns
        ),
    )
    seeded = slices.spread(sliced.unionByName(seed_rows, allowMissingColumns=True))
    filled = forward_fill(seeded, [SLICE_COLUMN, *keys], order_col, columns)
    return filled.filter(isnotnull(order_col)).drop(SLICE_COLUMN)


def find_runs(rows: DataFrame, slices: Slices, column: str) -> DataFrame:
    """Return one row per run of consecutive equal values in `column`, which must have no nulls.

    The result has a one-based `run_no`, the value, `started_at`, `ended_at`, `n_rows` and
    `next_value`. A run that crosses a slice boundary is merged under a single run number.
    """
    keys = slices.keys
    order_col = slices.order
    value = col(column)
    if slices.cuts is None:
        return _find_runs_per_key(rows, keys, order_col, column)
    partial_runs = _find_runs_per_key(
        slices.spread(slices.assign(rows)), [SLICE_COLUMN, *keys], order_col, column
    )
    slice_summaries = partial_runs.groupBy(SLICE_COLUMN, *keys).agg(
        min_by(value, "run_no").alias("_first"),
        max_by(value, "run_no").alias("_last"),
        F.max("run_no").alias("_pieces"),
    )
    window = ordered_window(keys, SLICE_COLUMN)
    continues_run = col("_first").eqNullSafe(lag("_last").over(window)).cast("int")
    run_offsets = slice_summaries.withColumn(
        "_started", col("_pieces") - continues_run
    ).select(
        SLICE_COLUMN,
        *keys,
        (F.sum("_started").over(window) - col("_pieces")).alias("_runs_before"),
        lead("_first").over(window).alias("_after"),
    )
    return (
        partial_runs.join(run_offsets, [SLICE_COLUMN, *keys])
        .groupBy(*keys, expr("_runs_before + run_no as run_no"), column)
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("n_rows").alias("n_rows"),
            max_by(coalesce("next_value", "_after"), SLICE_COLUMN).alias("next_value"),
        )
    )


def _find_runs_per_key(
    rows: DataFrame, keys: Sequence[str], order_col: str, column: str
) -> DataFrame:
    window = ordered_window(keys, order_col)
    adjacent_values = {
        "_previous": lag(column).over(window),
        "_next": lead(column).over(window),
    }
    return (
        rows.withColumns(adjacent_values)
        .withColumn(
            "run_no", count_if(col("_previous") != col(column)).over(window) + 1
        )
        .groupBy(*keys, "run_no", column)
        .agg(
            F.min(order_col).alias("started_at"),
            F.max(order_col).alias("ended_at"),
            count("*").alias("n_rows"),
            max_by("_next", order_col).alias("next_value"),
        )
    )
