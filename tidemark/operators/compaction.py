"""Compaction of an append-only history in a single shuffle, partitioned by series.

A series reloaded too often to fit in one task is *skewed*, and is compacted across all tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    broadcast,
    col,
    collect_list,
    count_if,
    explode,
    zeroifnull,
)

from tidemark.operators.history import (
    FRED_KEY,
    compact_arrivals,
    deduplicate_arrivals,
    keep_latest_per_key,
    filter_valid_rows,
)
from tidemark.session import (
    ROWS_PER_TASK,
    materialize,
    materialize_with_metrics,
    get_repartition_args,
)

ARRIVAL_KEY = [*FRED_KEY, "obs_id"]

_SERIES_KEY = ["panel_id", "series_id"]


def deduplicate_skewed_series(arrivals: DataFrame) -> tuple[DataFrame, int]:
    """Keep only the latest valid row per key in skewed series. Also return the input row count."""
    skewed_series, n_rows = _find_skewed_series(arrivals)
    if skewed_series is None:
        return arrivals, n_rows
    non_skewed, skewed = (
        arrivals.join(skewed_series, _SERIES_KEY, how)
        for how in ("left_anti", "left_semi")
    )
    return (
        non_skewed.unionByName(
            keep_latest_per_key(filter_valid_rows(skewed), FRED_KEY, "obs_id")
        ),
        n_rows,
    )


def split_latest_and_superseded(
    arrivals: DataFrame, superseded: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the compacted rows and the superseded arrival ids. Neither rescans the inputs."""
    skewed_series, n_rows = _find_skewed_series(
        arrivals.select(*_SERIES_KEY).union(superseded.select(*_SERIES_KEY))
    )

    def repartition_non_skewed(rows: DataFrame) -> DataFrame:
        rows = (
            rows
            if skewed_series is None
            else rows.join(skewed_series, _SERIES_KEY, "left_anti")
        )
        return rows.repartition(
            *get_repartition_args(rows.sparkSession, n_rows, _SERIES_KEY)
        )

    def filter_skewed(rows: DataFrame) -> DataFrame:
        return rows.join(skewed_series, _SERIES_KEY, "left_semi")

    latest, superseded_ids = _split_within_partitions(
        deduplicate_arrivals(arrivals, superseded, repartition_non_skewed)
    )
    if skewed_series is None:
        return latest, superseded_ids
    skewed_latest, skewed_superseded_ids = _split_with_anti_join(
        deduplicate_arrivals(arrivals, superseded, filter_skewed)
    )
    return latest.unionByName(skewed_latest), superseded_ids.unionByName(
        skewed_superseded_ids
    )


def _find_skewed_series(rows: DataFrame) -> tuple[DataFrame | None, int]:
    """Return the skewed series (fewer than there are tasks) or None, and the total row count."""
    is_skewed = col("count") > ROWS_PER_TASK
    row_counts = rows.groupBy(*_SERIES_KEY).count()
    metrics = zeroifnull(F.sum("count")), count_if(is_skewed)
    row_counts, (n_rows, n_skewed) = materialize_with_metrics(
        row_counts, "series-sizes", *metrics
    )
    return broadcast(row_counts.filter(is_skewed)) if n_skewed else None, n_rows


def _split_within_partitions(deduplicated: DataFrame) -> tuple[DataFrame, DataFrame]:
    compacted = compact_arrivals(deduplicated, collect_list("obs_id").alias("ids"))
    with_superseded_ids = compacted.withColumn(
        "ids", array_remove("ids", col("obs_id"))
    )
    materialized = materialize(with_superseded_ids, "compacted")
    return materialized.drop("ids"), materialized.select(
        *FRED_KEY, explode("ids").alias("obs_id")
    )


def _split_with_anti_join(deduplicated: DataFrame) -> tuple[DataFrame, DataFrame]:
    deduplicated = materialize(deduplicated, "arrivals")
    compacted = materialize(compact_arrivals(deduplicated), "compacted")
    return compacted, deduplicated.join(compacted, ARRIVAL_KEY, "left_anti").select(
        *ARRIVAL_KEY
    )
