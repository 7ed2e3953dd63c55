"""Joins and lookups that handle skewed keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    concat_ws,
    explode,
    expr,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    xxhash64,
    zeroifnull,
)

from tidemark.session import (
    materialize,
    materialize_with_metrics,
    get_shuffle_partitions,
)

MAX_BROADCAST_BYTES = 64 * 2**20
BYTES_PER_NUMBER = 8

_SALTS_PER_TASK = 8


def prepare_for_skew_join(lookup: DataFrame) -> DataFrame:
    """Rebalance the smaller side of a join so that hot keys on the other side can be split.

    Adaptive query execution (AQE) only splits skewed partitions when both sides come directly from
    a shuffle, not when the join reuses the partitioning of an aggregation or another join.
    """
    return lookup.hint("rebalance")


def left_join_lookup(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left-join a lookup table that has at most one row per key. Unmatched rows get nulls."""
    if keys:
        return rows.join(lookup, list(keys), "left")
    return rows.withColumns(
        {name: lookup.select(name).scalar() for name in lookup.columns}
    )


def broadcast_if_small(lookup: DataFrame, size_in_bytes: int) -> DataFrame:
    """Broadcast a lookup table if its measured size is within `MAX_BROADCAST_BYTES`."""
    return broadcast(lookup) if size_in_bytes <= MAX_BROADCAST_BYTES else lookup


def materialize_keys(keys: DataFrame, label: str) -> tuple[DataFrame, int]:
    """Materialize a table of keys and return it with its estimated size in bytes."""
    row_bytes = octet_length(struct(*keys.columns).cast("string")) + BYTES_PER_NUMBER
    materialized, (size_in_bytes,) = materialize_with_metrics(
        keys, label, zeroifnull(F.sum(row_bytes))
    )
    return materialized, size_in_bytes


def join_summary(
    rows: DataFrame, summary: DataFrame, keys: Sequence[str], numbers_per_key: int
) -> DataFrame:
    """Like `left_join_lookup`, for a summary aggregated from `rows`.

    The summary grows with the number of keys, so it is materialized and measured first. A small
    summary is broadcast to avoid shuffling `rows`. A large one uses a shuffle join in which both
    sides are shuffled, so AQE can split hot keys.
    """
    key_bytes = octet_length(concat_ws(",", *keys))
    size_metric = zeroifnull(F.sum(key_bytes + BYTES_PER_NUMBER * numbers_per_key))
    materialized, (size_in_bytes,) = materialize_with_metrics(
        summary, "summary", size_metric
    )
    return left_join_lookup(rows, broadcast_if_small(materialized, size_in_bytes), keys)


def join_skew_aware(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], lookup_bytes: int
) -> DataFrame:
    """Inner-join materialized rows to a materialized lookup of known size, avoiding skew.

    A small lookup is broadcast. Otherwise, each key with more rows than the average partition is
    salted. There are fewer hot keys than partitions, so they are safe to broadcast.
    """
    keys, n_partitions = list(keys), get_shuffle_partitions(rows.sparkSession)
    if lookup_bytes <= MAX_BROADCAST_BYTES:
        return rows.join(broadcast(lookup), keys)
    rows_per_partition = max(rows.count() / n_partitions, 1)
    n_salts = ceil(_SALTS_PER_TASK * col("count") / rows_per_partition).alias("_salts")
    hot_keys = (
        rows.groupBy(*keys)
        .count()
        .filter(col("count") > rows_per_partition)
        .select(*keys, n_salts)
    )
    hot_keys = broadcast(materialize(hot_keys, "hot-keys"))
    left, right = (
        df.join(hot_keys, keys, "left").fillna({"_salts": 1}) for df in (rows, lookup)
    )
    salted = left.withColumn("_salts", pmod(xxhash64(*rows.columns), col("_salts")))
    replicated = right.withColumn(
        "_salts", explode(sequence(lit(0), col("_salts") - 1))
    )
    return salted.join(replicated, [*keys, "_salts"]).drop("_salts")


def salted_fan_out_join(rows: DataFrame, wide_rows: DataFrame, key: str) -> DataFrame:
    """Inner-join narrow `rows` to `wide_rows`, where each wide row matches many narrow ones.

    The skew is in the join output, where AQE does not detect it, so the join is salted. The
    wide side is never broadcast, since Spark cannot estimate its size.
    """
    salt = pmod(xxhash64(*rows.columns), lit(get_shuffle_partitions(rows.sparkSession)))
    salted = rows.withColumn("_salt", salt)
    replicated = (
        salted.select(key, "_salt").distinct().join(wide_rows.hint("merge"), key)
    )
    return salted.join(replicated.hint("merge"), [key, "_salt"]).drop("_salt")


def search_sorted(
    rows: DataFrame,
    output_col: str,
    array_col: str,
    comparison: str,
    value: str,
    max_size: int,
) -> DataFrame:
    """Add `output_col`, the number of elements in the ascending `array_col` that are `<` or `<=` `value`.

    The binary search is unrolled into one projection per step, so it stays in whole-stage codegen.
    """
    rows = rows.withColumn(output_col, lit(0))
    for step in (2**power for power in reversed(range(max_size.bit_length()))):
        condition = f"get({array_col}, {output_col} + {step - 1}) {comparison} {value}"
        rows = rows.withColumn(
            output_col, expr(f"{output_col} + if({condition}, {step}, 0)")
        )
    return rows
