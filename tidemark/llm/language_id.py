"""Language identification by cross-parsing a text against a reference text for each language.

The text is split greedily into the longest phrases that occur in the reference, which a suffix
automaton finds in one pass. The phrase count times the logarithm of the reference length estimates
the cross entropy, and the language with the lowest estimate is predicted.

See Ziv and Merhav, "A measure of relative entropy between individual sequences with application to
universal classification", 1993.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    isnotnull,
    lit,
    lower,
    octet_length,
    regexp_replace,
    when,
    xxhash64,
    zeroifnull,
)

from tidemark.errors import InputError
from tidemark.llm import suffix_automaton
from tidemark.llm.batches import make_struct_array, text_udf, to_utf8_bytes
from tidemark.llm.frames import bounded_sample, text_or_empty, with_struct_fields
from tidemark.session import materialize_with_metrics

UNDETERMINED = "und"
MAX_SAMPLE_TEXTS = 1000
MAX_REFERENCE_BYTES = 2**17
MAX_MODEL_BYTES = 2**29

_SNIPPET_WORDS = 32
_HASH_BYTES = 16
_SLICE_BYTES = 2**23
_PREDICTION_TYPE = pa.struct(
    {"lang_pred": pa.string(), "score": pa.float64(), "bits_per_byte": pa.float64()}
)


@dataclass(frozen=True)
class LanguageModel:
    """The reference text length and suffix automaton transitions for one language."""

    language: str
    reference_bytes: int
    transitions: np.ndarray


def train_language_models(
    labelled_df: DataFrame,
    sample_texts: int = MAX_SAMPLE_TEXTS,
    reference_bytes: int = MAX_REFERENCE_BYTES,
    text_column: str = "text",
    language_column: str = "lang",
) -> list[LanguageModel]:
    """Train one model per language on the executors.

    Each reference holds at most `reference_bytes` of snippets from at most `sample_texts` distinct
    texts. Texts and snippets are sampled by hash, so duplicates count once. Rows with a null
    language or no letters are ignored; if no rows remain, the result is empty.
    """
    text = text_or_empty(text_column)
    language = col(language_column).cast("string")
    df = labelled_df.select(language.alias("language"), text.alias("text"))
    df = df.filter(isnotnull("language") & _has_letter(col("text")))
    df = df.withColumn("content", xxhash64("text"))
    distinct_keys = df.select("language", "content").distinct()
    sampled_keys = bounded_sample(distinct_keys, ["language"], sample_texts)
    sample = (
        df.join(sampled_keys, ["language", "content"])
        .select("language", "text")
        .distinct()
    )

    def train_model(group: pa.Table) -> pa.Table:
        reference = build_reference_text(
            to_utf8_bytes(group["snippet"].combine_chunks()), reference_bytes
        )
        transitions = suffix_automaton.build_automaton(reference).tobytes()
        return pa.table(
            [group["language"][:1], [len(reference)], [transitions]], list(schema)
        )

    def extract_snippets(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                select_candidate_snippets(text, reference_bytes)
                for text in to_utf8_bytes(texts)
            ]
        )

    snippets = text_udf(extract_snippets, pa.list_(pa.binary()))(
        _normalize_text(col("text"))
    )
    snippets_df = sample.select("language", snippets.alias("snippets"))
    by_language = snippets_df.selectExpr(
        "language", "explode(snippets) as snippet"
    ).groupBy("language")
    schema = {"language": "string", "size": "long", "transitions": "binary"}
    models_df = by_language.applyInArrow(
        train_model, ", ".join(map(" ".join, schema.items()))
    )
    size_expr = zeroifnull(F.sum(octet_length("transitions")))
    materialized_df, (model_bytes,) = materialize_with_metrics(
        models_df, "automata", size_expr
    )
    if model_bytes > MAX_MODEL_BYTES:
        raise InputError(f"the models take {model_bytes} bytes; lower reference_bytes")
    return [
        LanguageModel(name, length, np.frombuffer(transitions, np.int32).reshape(3, -1))
        for name, length, transitions in sorted(materialized_df.collect())
    ]


def identify_languages(
    docs: DataFrame, models: list[LanguageModel], text_column: str = "text"
) -> DataFrame:
    """Add `lang_pred`, its `score` and the cross entropy `bits_per_byte`, using only the text.

    Text is lowercased and only letters are used. The score is near 1 if the best language's margin
    is large relative to the random variation in phrase counts. If k languages tie, the score is 1/k
    and the first model is chosen. Text that is null or has no letters gets `und`, score 0 and null
    entropy, as does every text if `models` is empty. Rows are classified independently, and empty
    input gives empty output.
    """
    broadcast_models = docs.sparkSession.sparkContext.broadcast(models)
    predict_udf = text_udf(
        lambda texts: _predict(to_utf8_bytes(texts), broadcast_models.value),
        _PREDICTION_TYPE,
        _SLICE_BYTES,
    )
    text = text_or_empty(text_column)
    return with_struct_fields(
        docs, predict_udf(when(_has_letter(text), _normalize_text(text)).otherwise(""))
    )


def select_candidate_snippets(text: bytes, reference_bytes: int) -> list[bytes]:
    """Return a text's candidate snippets for the reference, each prefixed with its hash.

    Snippets are sampled from the whole text, but capped at about `reference_bytes` bytes in total.
    """
    words = text.split()
    starts = range(0, len(words), _SNIPPET_WORDS)
    snippets = (
        b" ".join([b"", *words[start : start + _SNIPPET_WORDS]]) for start in starts
    )
    return _take_lowest_hash_snippets(
        [
            xxhash.xxh3_128_digest(snippet) + snippet[:reference_bytes]
            for snippet in snippets
        ],
        reference_bytes,
    )


def build_reference_text(snippets: list[bytes], reference_bytes: int) -> bytes:
    """Concatenate the distinct candidate snippets in hash order, up to `reference_bytes` bytes."""
    snippet_texts = (
        snippet[_HASH_BYTES:]
        for snippet in _take_lowest_hash_snippets(snippets, reference_bytes)
    )
    return b"".join(snippet_texts)[: reference_bytes - 1] + b" "


def _has_letter(text: Column) -> Column:
    return text.rlike(r"\p{L}")


def _normalize_text(text: Column) -> Column:
    """Reduce the text to lowercase words, separated and surrounded by single spaces."""
    return regexp_replace(
        concat(lit(" "), lower(text), lit(" ")), r"[^\p{L}\p{M}]+", " "
    )


def _take_lowest_hash_snippets(snippets: list[bytes], target_bytes: int) -> list[bytes]:
    """Take distinct snippets in ascending hash order until their text totals `target_bytes`."""
    sorted_snippets = sorted(set(snippets))
    cumulative_bytes = np.cumsum(
        [len(snippet) - _HASH_BYTES for snippet in sorted_snippets]
    )
    return sorted_snippets[: np.searchsorted(cumulative_bytes, target_bytes) + 1]


def _predict(texts: list[bytes], models: list[LanguageModel]) -> pa.Array:
    if not models:
        return pa.array([(UNDETERMINED, 0.0, None)] * len(texts), _PREDICTION_TYPE)
    lengths = np.array([len(text) for text in texts])
    lanes = suffix_automaton.Lanes(texts)
    phrase_counts = np.array(
        [lanes.count_phrases(model.transitions) for model in models]
    )
    bits_per_phrase = np.log2([model.reference_bytes for model in models])
    bits = phrase_counts * bits_per_phrase[:, None]
    best_idx, is_empty = bits.argmin(0), lengths == 0
    noise_scale = np.sqrt(np.maximum(bits.min(0) * bits_per_phrase[best_idx], 1))
    score = 1 / np.exp((bits.min(0) - bits) / noise_scale).sum(0)
    labels = pa.array([*(model.language for model in models), UNDETERMINED])
    return make_struct_array(
        lang_pred=labels.take(np.where(is_empty, len(models), best_idx)),
        score=np.where(is_empty, 0, score),
        bits_per_byte=pa.array(bits.min(0) / np.maximum(lengths, 1), mask=is_empty),
    )
