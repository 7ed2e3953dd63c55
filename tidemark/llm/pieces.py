"""SentencePiece encoding with sampled segmentations, and lossless decoding."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, lit, xxhash64

from tidemark.llm.batches import (
    SLICE_BYTES,
    lengths_to_offsets,
    slices_by_size,
    make_struct_array,
    text_udf,
    to_utf8_bytes,
)
from tidemark.llm.frames import text_or_empty, with_struct_fields
from tidemark.llm.lattice import LATTICE_BYTES, PieceModel

ALPHA = 0.5

_SLICE_BYTES = LATTICE_BYTES // 2
_ENCODING_TYPE = pa.struct(
    {"piece_ids": pa.list_(pa.int32()), "n_pieces": pa.int64(), "lossless": pa.bool_()}
)


def sample_pieces(
    docs: DataFrame,
    model: PieceModel | None = None,
    alpha: float = ALPHA,
    seed: int = 0,
    key_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Add `piece_ids`, a sampled segmentation of each text, and the piece count `n_pieces`.

    Sampling depends only on the text, the row's key and `seed`, so reruns and task retries produce
    the same ids. Use a different seed for each epoch. With `alpha` 0 all segmentations are equally
    likely; higher values favour more probable pieces. `lossless` indicates whether the ids decode
    back to the original text.

    Null or empty text has no pieces. Null keys are valid, duplicate rows get the same ids, and
    empty input returns no rows. No shuffle is required.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model or PieceModel())

    def encode(texts: pa.Array, seeds: pa.Array) -> pa.Array:
        utf8_texts = to_utf8_bytes(texts)
        ids, offsets = broadcast_model.value.sample(utf8_texts, seeds.to_numpy(), alpha)
        lossless = [
            decoded == text
            for decoded, text in zip(
                broadcast_model.value.spell(ids, offsets), utf8_texts
            )
        ]
        piece_ids = pa.ListArray.from_arrays(offsets, ids)
        return make_struct_array(
            piece_ids=piece_ids, n_pieces=np.diff(offsets), lossless=pa.array(lossless)
        )

    row_seed = xxhash64(col(key_column).cast("string"), lit(seed))
    encode_udf = text_udf(encode, _ENCODING_TYPE, _SLICE_BYTES)
    return with_struct_fields(docs, encode_udf(text_or_empty(text_column), row_seed))


def decode_pieces(
    encoded: DataFrame,
    model: PieceModel | None = None,
    ids_column: str = "piece_ids",
    text_column: str = "text",
) -> DataFrame:
    """Decode each list of piece ids into `text_column`.

    A null or empty list decodes to an empty string. Null or out-of-vocabulary ids and invalid
    UTF-8 sequences decode to U+FFFD.
    """
    broadcast_model = encoded.sparkSession.sparkContext.broadcast(model or PieceModel())

    def decode(id_lists: pa.Array) -> pa.Array:
        offsets = lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        texts = []
        for rows in slices_by_size(offsets, SLICE_BYTES):
            ids = id_lists[rows].flatten().fill_null(-1).to_numpy()
            slice_offsets = offsets[rows.start : rows.stop + 1] - offsets[rows.start]
            texts += (
                text.decode(errors="replace")
                for text in broadcast_model.value.spell(ids, slice_offsets)
            )
        return pa.array(texts, pa.string())

    return encoded.withColumn(text_column, arrow_udf(decode, "string")(ids_column))
