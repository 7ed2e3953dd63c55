"""Group near-duplicate documents by their SimHash fingerprints (Charikar, 2002).

Fingerprints are deduplicated first, so a large group of identical documents becomes a single entry
in the Gray-order index. Only fingerprints and keys are shuffled, never the text.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnull,
    min_by,
    struct,
    to_json,
    xxhash64,
)

from tidemark.llm.batches import text_udf, to_utf8_bytes
from tidemark.llm.components import find_component_roots
from tidemark.llm.frames import (
    attach,
    row_key,
    unique_column_name,
    materialize_lookup,
    text_or_empty,
)
from tidemark.llm.gray_index import find_near_duplicate_edges
from tidemark.session import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42
_SHINGLE_BATCH_SIZE = 2**15


def compute_fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return the 64-bit SimHash of a text: the bitwise majority of its word shingle hashes.

    The text is ASCII-lowercased and split on ASCII whitespace. A text shorter than `shingle_words`
    words is treated as a single shingle, and a text with no words has fingerprint 0.
    """
    words = text.lower().split()
    width = min(shingle_words, len(words))
    num_shingles = len(words) - width + 1 if words else 0
    bit_counts = np.zeros(64, np.int64)
    digest = xxhash.xxh64_digest
    for start in range(0, num_shingles, _SHINGLE_BATCH_SIZE):
        shifted_words = (
            words[start + shift : start + shift + _SHINGLE_BATCH_SIZE]
            for shift in range(width)
        )
        hashes = b"".join(
            [
                digest(shingle, HASH_SEED)
                for shingle in map(b" ".join, zip(*shifted_words))
            ]
        )
        bit_counts += (
            np.unpackbits(np.frombuffer(hashes, np.uint8))
            .reshape(-1, 64)
            .sum(0, np.uint16)
        )
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles).tobytes(), "big", signed=True
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the id, `fingerprint` (a long) and `component_id` of every input row.

    Fingerprints within a Hamming distance of `max_distance` are connected, and `component_id` is
    the smallest id in the connected component. Null and empty texts have fingerprint 0, which is
    matched like any other. Duplicate rows are preserved. `component_id` is null only if every id
    in the group is null. Empty input gives an empty result, and other columns are ignored.
    """
    members_df = _assign_groups(
        docs, shingle_words, max_distance, id_column, text_column
    )
    return members_df.select(
        col("row_key.id").alias(id_column),
        "fingerprint",
        coalesce("keeper", "row_key")["id"].alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group from `find_near_duplicate_groups`.

    The row with the smallest id is kept, with nulls last. Ties are broken by the lowest hash of
    the text, then of the whole row.
    """
    members_df = _assign_groups(
        docs, shingle_words, max_distance, id_column, text_column
    )
    is_canonical = (col("keeper") == col("row_key")).alias("stays")
    key_counts_df = (
        members_df.filter("keeper is not null").groupBy("row_key", is_canonical).count()
    )
    duplicate_keys_df = materialize_lookup(
        key_counts_df.filter("not stays or count > 1"), "surplus"
    )

    status_column = unique_column_name(docs, "_verdict")
    flagged_df = attach(
        docs, row_key(id_column, text_column), duplicate_keys_df, status_column
    )
    unique_df = flagged_df.filter(isnull(status_column)).drop(status_column)
    if duplicate_keys_df.filter("stays").isEmpty():
        return unique_df
    tied_df = flagged_df.filter(col(status_column)["stays"]).drop(status_column)
    min_hash_row = min_by(struct("*"), xxhash64(to_json(struct("*")))).alias("row")
    return unique_df.union(
        tied_df.groupBy(row_key(id_column, text_column))
        .agg(min_hash_row)
        .select("row.*")
    )


def _assign_groups(
    docs: DataFrame,
    shingle_words: int,
    max_distance: int,
    id_column: str,
    text_column: str,
) -> DataFrame:
    """Return each row's key, fingerprint and canonical row key (`keeper`, null for singletons)."""

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [compute_fingerprint(text, shingle_words) for text in to_utf8_bytes(texts)],
            pa.int64(),
        )

    fingerprint = text_udf(compute_fingerprints, pa.int64())(
        text_or_empty(text_column)
    ).alias("fingerprint")
    fingerprints_df = materialize(
        docs.select(row_key(id_column, text_column), fingerprint), "fingerprints"
    )
    roots_df = find_component_roots(
        find_near_duplicate_edges(
            fingerprints_df.select("fingerprint").distinct(), max_distance
        )
    )
    roots_df = materialize_lookup(
        roots_df.withColumnRenamed("node", "fingerprint"), "roots"
    )
    fingerprints_df = fingerprints_df.join(roots_df, "fingerprint", "left")
    fingerprints_df = fingerprints_df.withColumn(
        "root", coalesce("root", "fingerprint")
    )
    canonical_key = F.min(struct(isnull("row_key.id"), "row_key"))["row_key"].alias(
        "keeper"
    )
    groups_df = (
        fingerprints_df.groupBy("root")
        .agg(canonical_key, count("*").alias("size"))
        .filter("size > 1")
    )
    return fingerprints_df.join(materialize_lookup(groups_df, "groups"), "root", "left")
