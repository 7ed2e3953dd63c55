"""A hierarchical Gray-order index for Hamming distance search over 64-bit fingerprints.

Neighbours in Gray order share most of their bits. Each index node covers a contiguous range of that
order and stores two bitmasks: the bits set in all members (`ones`) and clear in all (`zeros`).
Where one node has a one and another a zero, every pair of their members differs. This lower bound
on the distance tightens at each level, and a node pair is pruned once it exceeds the threshold.

A single sort order prunes too late for a large corpus. The bits are therefore split into blocks,
some of which must match between near-duplicates, with one sort order, or *table*, per choice of
leading blocks. Spark traverses the upper levels (prefix, range partition, page) with joins to find
candidate page pairs. Each task searches the levels within a pair and returns a spanning forest
rather than all matching pairs.

See Tang et al., "Efficient processing of Hamming-distance-based similarity-search queries over
MapReduce", 2015, and Manku, Jain and Das Sarma, "Detecting near-duplicates for web crawling", 2007.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_and,
    col,
    expr,
    inline,
    lit,
    shiftleft,
    shiftrightunsigned,
    spark_partition_id,
    struct,
)

from tidemark.llm.batches import run_starts
from tidemark.operators.joins import prepare_for_skew_join
from tidemark.session import materialize, get_shuffle_partitions

PAGE_SIZE = 1024
LEADING_BLOCKS = 2

_PAGE_SCHEMA = (
    "table int, part int, lead_mask long, lead long, ones long, zeros long,"
    " codes array<long>, fingerprints array<long>"
)


def find_near_duplicate_edges(
    fingerprints: DataFrame,
    max_distance: int,
    page_size: int = PAGE_SIZE,
    leading_blocks: int = LEADING_BLOCKS,
) -> DataFrame:
    """Return edges (a, b) with the same connected components as all pairs within `max_distance` bits.

    `fingerprints` has one distinct `fingerprint` per row. `page_size` and `leading_blocks` affect
    only performance: more leading blocks mean more tables, but fewer comparisons within each.
    """
    pages = _build_pages(
        _sort_by_gray_code(fingerprints, max_distance, leading_blocks), page_size
    )
    left_pages = pages.select(
        "page", "lead_mask", struct("codes", "fingerprints").alias("left")
    )
    right_pages = left_pages.select(
        col("page").alias("other"), col("left").alias("right")
    )
    pairs = (
        prepare_for_skew_join(_find_candidate_page_pairs(pages, max_distance))
        .join(left_pages, "page")
        .join(right_pages, "other")
    )
    repartitioned_pairs = pairs.repartition(
        get_shuffle_partitions(pages.sparkSession), "page", "other"
    )
    search_df = left_pages.unionByName(repartitioned_pairs, allowMissingColumns=True)

    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            edges = [_search_pages(*row, max_distance) for row in zip(*batch.columns)]
            yield pa.record_batch(list(np.concatenate(edges, axis=1)), ["a", "b"])

    return search_df.select("lead_mask", "left", "right").mapInArrow(
        search_batches, "a long, b long"
    )


def find_near_pairs(
    left: np.ndarray, right: np.ndarray | None, max_distance: int, match_mask: int = 0
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of code pairs from two pages that are within `max_distance` bits.

    If `right` is None, `left` is compared with itself. Pairs that differ in any bit of `match_mask`
    are skipped, since another table covers them.
    """
    depth = (max(len(left), 0 if right is None else len(right)) - 1).bit_length()
    left_levels = _build_tree_levels(left, depth)
    right_levels = left_levels if right is None else _build_tree_levels(right, depth)
    i = j = np.zeros(1, np.int32)
    for (left_ones, left_zeros), (right_ones, right_zeros) in zip(
        left_levels, right_levels
    ):
        diff_bits = (left_ones[i] & right_zeros[j]) | (left_zeros[i] & right_ones[j])
        is_candidate = np.bitwise_count(diff_bits.view(np.uint64)) <= max_distance
        is_candidate &= diff_bits & match_mask == 0
        if right is None:
            is_candidate &= i <= j
        i, j = i[is_candidate], j[is_candidate]
        if len(left_ones) < 2**depth:
            i = (2 * i[:, None] + np.int32([0, 0, 1, 1])).ravel()
            j = (2 * j[:, None] + np.int32([0, 1, 0, 1])).ravel()
    return i, j


def _build_tree_levels(codes: np.ndarray, depth: int) -> list[np.ndarray]:
    """Build the ones and zeros bitmasks for each level of a binary tree, from root to leaves.

    Padding leaves have every bit set in both masks, so they match nothing and do not affect their
    parents' masks.
    """
    leaves = np.full((2, 2**depth), -1, np.int64)
    leaves[:, : len(codes)] = codes, ~codes
    levels = [leaves]
    for _ in range(depth):
        levels.append(levels[-1][:, ::2] & levels[-1][:, 1::2])
    return levels[::-1]


def _search_pages(
    lead_mask: pa.Scalar,
    left: pa.StructScalar,
    right: pa.StructScalar,
    max_distance: int,
) -> np.ndarray:
    """Return a spanning forest of the near-duplicates in two pages, as a 2 x n fingerprint array."""
    pages = [left, right] if right.is_valid else [left]
    codes = [page["codes"].values.to_numpy() for page in pages]
    fingerprints = np.concatenate(
        [page["fingerprints"].values.to_numpy() for page in pages]
    )
    right_codes = codes[1] if right.is_valid else None
    i, j = find_near_pairs(codes[0], right_codes, max_distance, lead_mask.as_py())
    j = j + (len(fingerprints) - len(codes[-1]))
    root = np.arange(len(fingerprints))
    while len(i):
        np.minimum.at(root, np.maximum(i, j), np.minimum(i, j))
        while (root != root[root]).any():
            root = root[root]
        unmerged = root[i] != root[j]
        i, j = root[i[unmerged]], root[j[unmerged]]
    return np.stack([fingerprints, fingerprints[root]])[
        :, fingerprints != fingerprints[root]
    ]


def _sort_by_gray_code(
    fingerprints: DataFrame, max_distance: int, leading_blocks: int
) -> DataFrame:
    """Permute each fingerprint into one `code` per table, leading blocks first, in Gray order."""
    n_blocks = max_distance + leading_blocks
    if max_distance < 0 or leading_blocks < 1 or n_blocks > 64:
        raise ValueError("the distance and the leading blocks must fit into 64 bits")
    blocks = list(pairwise(64 * block // n_blocks for block in range(n_blocks + 1)))
    tables = []
    for table_id, leading in enumerate(combinations(blocks, leading_blocks)):
        code, remaining_bits = lit(0).cast("long"), 64
        for low, high in [
            *leading,
            *(block for block in blocks if block not in leading),
        ]:
            remaining_bits -= high - low
            bits = shiftrightunsigned(
                shiftleft("fingerprint", 64 - high), 64 - high + low
            )
            code = code.bitwiseOR(shiftleft(bits, remaining_bits))
        lead_mask = lit(-1 << 64 - sum(high - low for low, high in leading)).cast(
            "long"
        )
        fields = (
            lit(table_id).alias("table"),
            lead_mask.alias("lead_mask"),
            code.alias("code"),
        )
        tables.append(struct(*fields))
    entries = fingerprints.select("fingerprint", inline(array(*tables)))
    entries = entries.withColumn("rank", col("code"))
    for shift in (1, 2, 4, 8, 16, 32):
        entries = entries.withColumn(
            "rank", expr(f"rank ^ shiftrightunsigned(rank, {shift})")
        )
    return entries.repartitionByRange("table", "rank").sortWithinPartitions(
        "table", "rank"
    )


def _build_pages(entries: DataFrame, page_size: int) -> DataFrame:
    """Split the sorted entries into pages and materialize them.

    The first and last prefix of a chunk may continue in other chunks, so each gets its own page,
    with the prefix as `lead`. The page between them is self-contained and has a null `lead`.
    """

    def split_into_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table_ids, partition_ids, lead_masks, codes, _ = (
                column.to_numpy() for column in batch.columns
            )
            prefix_starts = np.union1d(
                run_starts(table_ids), run_starts(codes & lead_masks)
            )
            chunk_bounds = np.union1d(
                run_starts(table_ids), [*range(0, len(codes), page_size), len(codes)]
            )
            next_prefix_idx = np.searchsorted(prefix_starts, chunk_bounds[:-1], "right")
            last_prefix_idx = (
                np.searchsorted(prefix_starts, chunk_bounds[1:], "left") - 1
            )
            page_bounds = np.union1d(
                chunk_bounds,
                np.append(prefix_starts, len(codes))[
                    np.append(next_prefix_idx, last_prefix_idx)
                ],
            )
            page_starts = page_bounds[:-1]
            offsets = pa.array(page_bounds, pa.int32())
            is_interior = ~np.isin(page_starts, chunk_bounds) & ~np.isin(
                page_bounds[1:], chunk_bounds
            )
            yield pa.record_batch(
                {
                    "table": table_ids[page_starts],
                    "part": partition_ids[page_starts],
                    "lead_mask": lead_masks[page_starts],
                    "lead": pa.array(
                        (codes & lead_masks)[page_starts], mask=is_interior
                    ),
                    "ones": np.bitwise_and.reduceat(codes, page_starts),
                    "zeros": np.bitwise_and.reduceat(~codes, page_starts),
                    "codes": pa.ListArray.from_arrays(offsets, batch["code"]),
                    "fingerprints": pa.ListArray.from_arrays(
                        offsets, batch["fingerprint"]
                    ),
                }
            )

    partition_id = spark_partition_id().alias("part")
    entries = entries.select("table", partition_id, "lead_mask", "code", "fingerprint")
    # Derive each page's id from its first code, so that ids are deterministic across task retries.
    page_id = struct("table", col("codes")[0].alias("first"))
    return materialize(
        entries.mapInArrow(split_into_pages, _PAGE_SCHEMA).withColumn("page", page_id),
        "pages",
    )


def _find_candidate_page_pairs(pages: DataFrame, max_distance: int) -> DataFrame:
    """Return pairs (page, other) that share a prefix, pruned at partition and then page level."""

    def may_match(left: str, right: str) -> Column:
        diff_bits = f"({left}.ones & {right}.zeros) | ({left}.zeros & {right}.ones)"
        return expr(f"bit_count({diff_bits}) <= {max_distance}")

    def select_join_side(
        nodes: DataFrame, node_alias: str, partition_alias: str, *fields: str
    ) -> DataFrame:
        node = struct("ones", "zeros", *fields).alias(node_alias)
        return nodes.select("table", "lead", col("part").alias(partition_alias), node)

    join_keys = ["table", "lead"]
    boundary_pages = pages.filter("lead is not null")
    mask_aggs = bit_and("ones").alias("ones"), bit_and("zeros").alias("zeros")
    partition_nodes = prepare_for_skew_join(
        boundary_pages.groupBy(*join_keys, "part").agg(*mask_aggs)
    )
    return (
        select_join_side(partition_nodes, "upper", "part")
        .join(select_join_side(partition_nodes, "other_upper", "other_part"), join_keys)
        .filter(expr("part <= other_part") & may_match("upper", "other_upper"))
        .join(
            select_join_side(boundary_pages, "lower", "part", "page"),
            [*join_keys, "part"],
        )
        .filter(may_match("lower", "other_upper"))
        .join(
            select_join_side(boundary_pages, "other_lower", "other_part", "page"),
            [*join_keys, "other_part"],
        )
        .filter(may_match("lower", "other_lower"))
        .filter("part < other_part or lower.page < other_lower.page")
        .select("lower.page", col("other_lower.page").alias("other"))
    )
