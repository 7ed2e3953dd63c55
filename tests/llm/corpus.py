"""Synthetic documents for the corpus tests."""

from __future__ import annotations

import random
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
SYLLABLES = {
    "en": "the ing and tion er re st th ly ble wh ou ed sh ea in on at es or".split(),
    "de": "sch ung keit ver ein ach pf tz ie ge be lich ö ü ß en zu au ch er".split(),
    "ru": "про ст ов ни ко ра ен ть ль ско го на по то ли ва ет ом ие ый".split(),
}

# Names that collide with the operators' output or intermediate columns.
CONFLICTING_COLUMNS = (
    "row_key row _result _leak _verdict _found _parsed _rendered _language_band fingerprint seed"
    " words start count key root spans score label language script kept n_words piece_ids bucket"
).split()


def generate_text(seed: int, num_words: int, language: str = "en") -> str:
    """Generate a text of synthetic words, deterministic for a given seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def create_documents_df(
    spark: SparkSession, rows: Sequence[tuple], partitions: int = 3
) -> DataFrame:
    """Create a `documents` DataFrame, filling omitted trailing columns with nulls."""
    table = pa.Table.from_pylist(
        [dict(zip(DOCUMENTS_SCHEMA.names, row)) for row in rows], DOCUMENTS_SCHEMA
    )
    return spark.createDataFrame(table).repartition(partitions)


def documents_from_texts(
    spark: SparkSession, texts: Sequence[str | None], partitions: int = 3
) -> DataFrame:
    """Create a `documents` DataFrame from texts, with sequential IDs starting at 0."""
    return create_documents_df(spark, list(enumerate(texts)), partitions)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add `CONFLICTING_COLUMNS` and a column with a dot in its name, all set to 'mine'."""
    return df.withColumns(dict.fromkeys([*CONFLICTING_COLUMNS, "a.b"], lit("mine")))


def values_by_doc_id(df: DataFrame, column: str) -> dict:
    """Collect a column into a dict keyed by `doc_id`."""
    return dict(df.select("doc_id", column).collect())


# Null, empty and very long texts, a duplicate row, a duplicate ID, null IDs and duplicate texts.
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n"),
    (4, generate_text(4, 40_000), "en"),
    (5, generate_text(5, 90), "en"),
    (5, generate_text(5, 90), "en"),
    (6, generate_text(6, 90), "en"),
    (6, generate_text(7, 90, "de"), "de"),
    (None, generate_text(8, 90)),
    (None, generate_text(9, 90, "ru"), "ru"),
    (10, "x" * 3000),
    (11, "𝒳 ▁ \x00 漢字 👩\u200d👩\u200d👧 \u00a0 \u2028 é"),
    (12, generate_text(12, 90)),
    (13, generate_text(12, 90)),
]
