"""Connected components by alternating large-star and small-star steps.

Each step is a partial aggregation and a join that adaptive query execution can split, so no task
has to process all neighbours of a node. See Kiveris and others, "Connected components in MapReduce
and beyond", 2014.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    greatest,
    isnotnull,
    least,
    when,
)

from tidemark.operators.joins import prepare_for_skew_join
from tidemark.session import materialize, materialize_with_metrics


def find_component_roots(input_edges: DataFrame) -> DataFrame:
    """Given edges (a, b), return each `node` with the smallest node in its component as `root`.

    Root nodes themselves have no row in the result.
    """
    ordered = input_edges.select(
        greatest("a", "b").alias("high"), least("a", "b").alias("low")
    )
    edges = materialize(ordered.filter("high != low").distinct(), "links")
    changed = True
    while changed:
        next_edges = _small_star(_large_star(edges))
        deduplicated = next_edges.groupBy("high", "low").agg(
            F.max("moved").alias("moved")
        )
        edges, (changed,) = materialize_with_metrics(
            deduplicated, "stars", count_if("moved")
        )
    return edges.select(col("high").alias("node"), col("low").alias("root"))


def _min_neighbours(edges: DataFrame, join_key: str) -> DataFrame:
    return prepare_for_skew_join(
        edges.groupBy(col("high").alias(join_key)).agg(F.min("low").alias("lowest"))
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's low endpoint with that endpoint's smallest neighbour, if smaller."""
    joined = edges.join(_min_neighbours(edges, "low"), "low", "left")
    low = coalesce("lowest", "low").alias("low")
    return joined.select("high", low, isnotnull("lowest").alias("moved"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to the smallest of them."""
    is_min_neighbour = col("low") == col("lowest")
    return edges.join(_min_neighbours(edges, "high"), "high").select(
        when(is_min_neighbour, col("high")).otherwise(col("low")).alias("high"),
        col("lowest").alias("low"),
        (col("moved") | ~is_min_neighbour).alias("moved"),
    )
