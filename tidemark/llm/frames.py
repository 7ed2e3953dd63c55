"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    make_valid_utf8,
    shiftrightunsigned,
    struct,
    xxhash64,
    zeroifnull,
)

from tidemark.operators.joins import broadcast_if_small, join_summary
from tidemark.session import materialize, materialize_with_metrics

# Estimated size of a row in a broadcast hash table, excluding any arrays it contains.
BYTES_PER_LOOKUP_ROW = 128


def unique_column_name(df: DataFrame, candidate: str) -> str:
    """Append underscores to `candidate` until it does not collide with a column of `df`."""
    existing_names = {name.lower() for name in df.columns}
    while candidate in existing_names:
        candidate += "_"
    return candidate


def with_struct_fields(df: DataFrame, struct_expr: Column) -> DataFrame:
    """Add each field of `struct_expr` as a column, replacing columns of the same name."""
    temp_column = unique_column_name(df, "_result")
    df = df.withColumn(temp_column, struct_expr)
    field_names = df.schema[temp_column].dataType.names
    return df.withColumns({name: col(temp_column)[name] for name in field_names}).drop(
        temp_column
    )


def text_or_empty(column: str) -> Column:
    """Return the text column, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return coalesce(make_valid_utf8(col(column).cast("string")), lit(""))


def text_as_bytes(column: str) -> Column:
    """Return the raw bytes of the text column, or empty bytes for null."""
    return coalesce(col(column).cast("string"), lit("")).cast("binary")


def row_key(id_column: str, text_column: str) -> Column:
    """Build a document key that tolerates null or non-unique ids. Duplicate rows share a key."""
    content_hash = xxhash64(col(text_column))
    return struct(col(id_column).alias("id"), content_hash.alias("content")).alias(
        "row_key"
    )


def materialize_lookup(
    df: DataFrame, label: str, array_bytes: Column | int = 0
) -> DataFrame:
    """Materialize the smaller side of a join, and broadcast it if its estimated size allows.

    Otherwise it is read back for a shuffle join, where adaptive execution splits skewed partitions.
    """
    size_expr = zeroifnull(F.sum(lit(BYTES_PER_LOOKUP_ROW) + array_bytes))
    materialized_df, (size_in_bytes,) = materialize_with_metrics(df, label, size_expr)
    return broadcast_if_small(materialized_df, size_in_bytes)


def attach(
    docs: DataFrame, join_key: Column, lookup: DataFrame, name: str
) -> DataFrame:
    """Left join `lookup` on its unique `row_key`, as the struct column `name` (null if unmatched)."""
    packed = lookup.select(struct(*lookup.columns).alias(name))
    return docs.join(packed, join_key == col(name)["row_key"], "left")


def bounded_sample(
    df: DataFrame, group_columns: Sequence[str], limit: int
) -> DataFrame:
    """Sample the `limit` rows with the lowest hashes per group, as a materialized lookup.

    Expects narrow, distinct rows. Groups are counted first and prefiltered to about twice the limit
    before the shuffle for ranking, so that no single task receives all of a large group.
    """
    df = materialize(df, "population")
    group_sizes = df.groupBy(*group_columns).agg(count("*").alias("_group_rows"))
    hash_fraction = shiftrightunsigned(xxhash64(*df.columns), 11) / 2.0**53
    with_sizes = join_summary(df, group_sizes, group_columns, numbers_per_key=1)
    candidates = with_sizes.filter(hash_fraction * col("_group_rows") < 2 * limit + 32)
    if group_columns:
        row_number = F.row_number().over(
            Window.partitionBy(*group_columns).orderBy(hash_fraction, *df.columns)
        )
        sample = candidates.withColumn("_place", row_number).filter(
            col("_place") <= limit
        )
    else:
        sample = candidates.orderBy(hash_fraction, *df.columns).limit(limit)
    return materialize_lookup(sample.select(*df.columns), "sample")
