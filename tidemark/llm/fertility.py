"""Text quality filters based on tokenizer fertility: how efficiently public tokenizers encode text.

Prose in a given language has a stable number of characters per token, a low byte-fallback rate and
high token entropy. Markup, all-caps text, lists, broken encodings and repetition do not. Typical
values vary by language and script, so each gets its own bands (accepted metric ranges).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    isnull,
    least,
    lit,
    log2,
    percentile,
    size,
    sqrt,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from tidemark.llm import text_statistics as statistics
from tidemark.llm.batches import (
    expand_ranges,
    run_starts,
    make_struct_array,
    text_udf,
    to_utf8_bytes,
)
from tidemark.llm.frames import (
    attach,
    unique_column_name,
    materialize_lookup,
    text_or_empty,
    with_struct_fields,
)
from tidemark.llm.vocabularies import (
    MAX_CACHED_WORDS,
    ByteLevelVocabulary,
    SentencePieceVocabulary,
    DictionaryEncodedTexts,
    split_words,
)
from tidemark.session import materialize

# Entropy is averaged over windows of this many tokens, so that it does not depend on text length.
ENTROPY_TOKENS = 128
COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
# Words per shingle. Texts with the same MinHash share a near-duplicate bucket (`copy_cell`).
SHINGLE_WORDS = 4

# Weights are scaled to integers, so that their sums do not depend on the partitioning.
_TEXT_WEIGHT_SCALE = 2**24
# Inlier cutoff, in median deviations from the language's median, and the number of trimming passes.
_MAX_INLIER_DEVIATIONS = 4
_OUTLIER_TRIM_PASSES = 3


@dataclass(frozen=True)
class MetricLimits:
    """Corpus-independent hard limits for a metric, and the bounds on its spread.

    A side without a limit is also unbounded in the fitted bands. `by_language` marks metrics that
    vary widely between languages of the same script.
    """

    low: float | None
    high: float | None
    min_spread: float
    max_spread: float
    by_language: bool = True


METRIC_LIMITS = {
    "chars_per_piece": MetricLimits(0.3, 8.0, 0.05, 0.5),
    "chars_per_byte_token": MetricLimits(0.25, 8.0, 0.05, 0.5),
    "fallback_share": MetricLimits(None, 0.5, 0.02, 0.1),
    "token_entropy": MetricLimits(0.5, None, 0.01, 0.03, by_language=False),
}

# Per-script (low, high) overrides for `METRIC_LIMITS`. The fewer letters of a script the default
# vocabulary covers, the more of its ordinary prose is encoded as fallback bytes.
SCRIPT_LIMITS = {
    (
        "NONE",
        "FEMININE",
        "FULLWIDTH",
        "MASCULINE",
        "MATHEMATICAL",
        "MICRO",
        "MODIFIER",
    ): {},
    ("ARABIC", "ARMENIAN", "DEVANAGARI", "GEORGIAN", "GREEK", "HEBREW", "TAMIL"): {},
    ("CJK", "HANGUL", "HIRAGANA", "KATAKANA", "KHMER", "THAI"): {},
    ("CYRILLIC", "LATIN"): {"token_entropy": (0.6, None)},
    ("BENGALI", "KANNADA", "MYANMAR", "SINHALA", "TELUGU", "TIBETAN"): {
        "fallback_share": (None, 0.75)
    },
}
DEFAULT_SCRIPT_LIMITS = {
    "chars_per_piece": (0.25, 8.0),
    "fallback_share": (None, 1.0),
    "token_entropy": (0.35, None),
}


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the quality rules.

    A text fails the base rules if it has fewer than `min_words` words, or more than
    `max_repeat_percent` of them are in repeated trigrams. Each metric has two bands, which extend
    `inner_fence` and `outer_fence` times the interquartile range beyond the quartiles from
    `fit_bands`. They are wider for texts shorter than the median, whose metrics are noisier. A text
    is rejected if it falls outside any outer band or more than `max_doubts` inner bands. The bands
    of a language or script get full weight once it has `min_texts` texts (counting near-duplicates
    once), and proportional weight below that.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    inner_fence: float = 1.5
    outer_fence: float = 4.0
    max_doubts: int = 2
    min_texts: int = 50

    def base_failed(self) -> Column:
        """Return whether a text fails the word count or repetition rule."""
        n_words = col("n_words")
        n_repeat_words = col("n_repeat_words")
        return (n_words < self.min_words) | (
            100 * n_repeat_words > self.max_repeat_percent * n_words
        )


def measure_fertility(
    docs: DataFrame,
    text_column: str = "text",
    piece_model: str | None = None,
    byte_model: str | None = None,
) -> DataFrame:
    """Add `COUNT_COLUMNS`, the metrics in `METRIC_LIMITS`, the dominant `script` and `copy_cell`.

    Whitespace is normalized before tokenization, so layout does not affect the tokens. The fallback
    rate and the entropy (0 to 1) come from the SentencePiece model. Rows are measured
    independently. A null or empty text gets zeros and the script NONE.
    """
    vocabularies = (
        SentencePieceVocabulary(piece_model, remembered_words=MAX_CACHED_WORDS // 2),
        ByteLevelVocabulary(byte_model, remembered_words=MAX_CACHED_WORDS // 2),
    )
    broadcast_vocabs = docs.sparkSession.sparkContext.broadcast(vocabularies)
    fields = {
        **dict.fromkeys(COUNT_COLUMNS, pa.int64()),
        **dict.fromkeys(METRIC_LIMITS, pa.float64()),
    }
    return_type = pa.struct({**fields, "script": pa.string(), "copy_cell": pa.int64()})
    metrics_udf = text_udf(
        lambda texts: _compute_metrics(texts, *broadcast_vocabs.value), return_type
    )
    return with_struct_fields(docs, metrics_udf(text_or_empty(text_column)))


def fit_bands(
    metrics_df: DataFrame,
    rules: QualityRules = QualityRules(),
    language_column: str | None = "lang",
    source_column: str | None = "source",
) -> DataFrame:
    """Compute metric quartiles per `script` and `language` (null for the script-level rollup).

    Uses all texts that pass the base rules. Exact and near-duplicates share the weight of one text.
    If there is a source column, each source is capped at the mean source weight of its language.
    Quartiles are computed over each language's inliers, the texts near its medians, so they remain
    robust when a third of the weight is low-quality text. Metrics are rounded first, so that each
    task sends a small histogram and the quartiles are still exact. The script NONE is not prose and
    gets no band.
    """
    texts = metrics_df.filter(~rules.base_failed() & (col("script") != "NONE")).select(
        "script",
        _language_or_null(language_column).alias("language"),
        _source_or_null(metrics_df, source_column).alias("source"),
        "copy_cell",
        "n_words",
        *(F.round(name, 3).alias(name) for name in METRIC_LIMITS),
    )
    language_groups = array_distinct(array("language", lit(None)))
    n_texts = F.round(F.sum("share") / _TEXT_WEIGHT_SCALE).cast("long").alias("n_texts")
    return (
        _with_inlier_weights(_with_weights(texts))
        .withColumn("language", explode(language_groups))
        .groupBy("script", "language")
        .agg(n_texts, *_inlier_quantiles(0.25, 0.75))
    )


def evaluate_quality(
    metrics_df: DataFrame,
    rules: QualityRules = QualityRules(),
    language_column: str | None = "lang",
    bands: DataFrame | None = None,
    source_column: str | None = "source",
) -> DataFrame:
    """Add `base_failed`, `kept` and `out_of_band`, which lists metrics outside their inner band.

    The hard limits in `SCRIPT_LIMITS` always apply, and fitted bands can only tighten them.
    Language bands are weighted by sample size and fall back to script bands (for example when the
    language is null). Bounds are inclusive. `bands` may come from `fit_bands` on a trusted corpus;
    by default the input is materialized and the bands are fitted on it. Duplicate rows get the
    same result.
    """
    if bands is None:
        metrics_df = materialize(metrics_df, "fertility")
        bands = fit_bands(metrics_df, rules, language_column, source_column)
    group_key = struct("script", "language").alias("row_key")
    keyed_bands = bands.select(group_key, "n_texts", "usual_words", *METRIC_LIMITS)
    lookup = materialize_lookup(keyed_bands, "bands", 32 * len(METRIC_LIMITS))
    band_columns = unique_column_name(metrics_df, "_language_band"), unique_column_name(
        metrics_df, "_script_band"
    )
    for band_column, key_column in zip(band_columns, (language_column, None)):
        join_key = struct("script", _language_or_null(key_column).alias("language"))
        metrics_df = attach(metrics_df, join_key, lookup, band_column)
    limits_column = unique_column_name(metrics_df, "_script_limits")
    metrics_df = metrics_df.withColumn(limits_column, _script_limits())

    def compute_bound(name: str, side: int, fence: float) -> Column:
        clamp, signed_fence = (least, fence) if side else (greatest, -fence)
        blended = limit = col(limits_column)[name][side]
        for band in map(col, reversed(band_columns)):
            spread = _adjust_spread(
                band[name][1] - band[name][0], METRIC_LIMITS[name], band
            )
            fitted = clamp(limit, band[name][side] + signed_fence * spread)
            weight = least(
                zeroifnull(band["n_texts"]) / max(rules.min_texts, 1), lit(1)
            )
            blended = weight * fitted + (1 - weight) * blended
        return blended

    def find_violations(fence: float) -> Column:
        violations = []
        for name, limits in METRIC_LIMITS.items():
            out_of_band = lit(False)
            if limits.low is not None:
                out_of_band |= col(name) < compute_bound(name, 0, fence)
            if limits.high is not None:
                out_of_band |= col(name) > compute_bound(name, 1, fence)
            violations.append(when(out_of_band, name))
        return array_compact(array(*violations))

    inner_violations = find_violations(rules.inner_fence)
    base_failed = rules.base_failed()
    passes_bands = (size(find_violations(rules.outer_fence)) == 0) & (
        size(inner_violations) <= rules.max_doubts
    )
    result_columns = {
        "base_failed": base_failed,
        "out_of_band": inner_violations,
        "kept": ~base_failed & passes_bands,
    }
    return metrics_df.withColumns(result_columns).drop(*band_columns, limits_column)


def drop_low_quality(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    text_column: str = "text",
    language_column: str | None = "lang",
    piece_model: str | None = None,
    byte_model: str | None = None,
    source_column: str | None = "source",
) -> DataFrame:
    """Return the rows that pass `evaluate_quality`, with only their original columns."""
    packed = docs.select(
        struct("*").alias("row"),
        _language_or_null(language_column).alias("language"),
        _source_or_null(docs, source_column).alias("source"),
    ).withColumn("text", col("row")[text_column])
    metrics_df = measure_fertility(packed, "text", piece_model, byte_model).drop("text")
    return (
        evaluate_quality(metrics_df, rules, "language").filter("kept").select("row.*")
    )


def _language_or_null(column: str | None) -> Column:
    return (col(column) if column else lit(None)).cast("string")


def _source_or_null(df: DataFrame, column: str | None) -> Column:
    return (col(column) if column in df.columns else lit(None)).cast("string")


def _script_limits() -> Column:
    """Return a struct with the [low, high] limits of each metric for the row's script."""

    def build_limits(overrides: dict[str, tuple[float | None, float | None]]) -> Column:
        bounds = {
            name: (default.low, default.high) for name, default in METRIC_LIMITS.items()
        } | overrides
        return struct(*(lit(list(bounds[name])).alias(name) for name in METRIC_LIMITS))

    limits = build_limits(DEFAULT_SCRIPT_LIMITS)
    for scripts, overrides in SCRIPT_LIMITS.items():
        limits = when(col("script").isin(*scripts), build_limits(overrides)).otherwise(
            limits
        )
    return limits


def _with_weights(texts: DataFrame) -> DataFrame:
    """Add weights that discount near-duplicates and large sources, and materialize the result.

    `share` splits the weight of one text across its MinHash bucket. `weight` is that share after
    the per-source cap. Texts with a null source are not capped.
    """
    bucket_key = struct("script", "language", "copy_cell").alias("row_key")
    duplicate_buckets = materialize_lookup(
        texts.groupBy(bucket_key).count().filter("count > 1"), "cells"
    )
    share = ceil(_TEXT_WEIGHT_SCALE / coalesce("cell.count", lit(1)))
    texts = attach(texts, bucket_key, duplicate_buckets, "cell").withColumn(
        "share", share
    )

    source_key = struct("script", "language", "source").alias("row_key")
    source_totals = materialize(
        texts.groupBy(source_key).agg(F.sum("share").alias("mass")), "sources"
    )
    group_key = struct("row_key.script", "row_key.language").alias("row_key")
    means = source_totals.select(group_key, "mass").groupBy("row_key")
    means = materialize_lookup(
        means.agg((F.sum("mass") / count("*")).alias("mass")), "means"
    )
    scale = (col("mean.mass") / col("mass")).alias("scale")
    large_sources = attach(source_totals, group_key, means, "mean").select(
        "row_key", scale
    )
    large_sources = materialize_lookup(
        large_sources.filter("scale < 1 and row_key.source is not null"), "large"
    )

    weight = ceil(col("share") * coalesce("large.scale", lit(1))).alias("weight")
    columns = ("script", "language", "n_words", *METRIC_LIMITS, "share", weight)
    return materialize(
        attach(texts, source_key, large_sources, "large").select(*columns), "weighted"
    )


def _with_inlier_weights(texts: DataFrame) -> DataFrame:
    """Add `core_weight`: a text's weight if all metrics are near its language's medians, else 0.

    Uses the smaller of the two one-sided median deviations, since outliers inflate the deviation on
    their side. They also shift the median, so each pass reclassifies all texts against the previous
    pass's inliers. Texts of unknown language may be a mix of languages, so they get the maximum
    spread for language-dependent metrics.
    """
    group_key = struct("script", "language").alias("row_key")
    stats = col("centre")
    is_outlier = lit(False)
    for name, limits in METRIC_LIMITS.items():
        lower, median, upper = (stats[name][i] for i in range(3))
        spread = 2 * least(median - lower, upper - median)
        if limits.by_language:
            spread = when(isnull("language"), limits.max_spread).otherwise(spread)
        is_outlier |= (
            F.abs(col(name) - median)
            > _MAX_INLIER_DEVIATIONS * _adjust_spread(spread, limits, stats) / 2
        )

    inlier_weight = when(is_outlier, 0).otherwise(col("weight"))
    weighted_df = texts.withColumn("core_weight", col("weight"))
    for _ in range(_OUTLIER_TRIM_PASSES):
        stats_df = weighted_df.groupBy(group_key).agg(
            *_inlier_quantiles(0.25, 0.5, 0.75)
        )
        weighted_df = attach(
            texts,
            group_key,
            materialize_lookup(stats_df, "centres", 40 * len(METRIC_LIMITS)),
            "centre",
        )
        weighted_df = weighted_df.withColumn("core_weight", inlier_weight)
    return weighted_df


def _inlier_quantiles(*probabilities: float) -> list[Column]:
    """Return aggregates for the median length and metric quantiles, weighted by `core_weight`."""
    median_log_length = percentile(F.round(log2("n_words"), 1), 0.5, col("core_weight"))
    quantiles = (
        percentile(name, probabilities, col("core_weight")).alias(name)
        for name in METRIC_LIMITS
    )
    return [F.pow(2, median_log_length).alias("usual_words"), *quantiles]


def _adjust_spread(spread: Column, limits: MetricLimits, band: Column) -> Column:
    """Clamp the spread to its bounds, then widen it for texts shorter than the median."""
    noise_factor = sqrt(greatest(try_divide(band["usual_words"], "n_words"), lit(1)))
    return noise_factor * least(
        greatest(spread, lit(limits.min_spread)), lit(limits.max_spread)
    )


def _compute_metrics(
    texts: pa.Array,
    piece_vocab: SentencePieceVocabulary,
    byte_vocab: ByteLevelVocabulary,
) -> pa.Array:
    counts, scripts, normalized_texts = [], [], []
    for text in to_utf8_bytes(texts):
        words = text.split()
        lines = statistics.get_nonblank_lines(text)
        normalized_texts.append(b" ".join([b"", *words]))
        scripts.append(statistics.detect_dominant_script(text))
        counts.append(
            (
                len(words),
                statistics.count_code_points(normalized_texts[-1]) - len(words),
                statistics.count_bytes(text, statistics.SYMBOLS),
                len(lines) - len(set(lines)),
                statistics.words_in_repeats(words),
            )
        )
    counts = dict(zip(COUNT_COLUMNS, np.array(counts).T.copy()))
    n_chars = counts["word_chars"] + counts["n_words"]

    words = split_words(pa.array(normalized_texts, pa.large_binary()))
    token_ids, offsets = piece_vocab.encode(words)
    n_pieces = np.maximum(np.diff(offsets), 1)
    n_fallbacks = np.diff(
        np.searchsorted(np.flatnonzero(piece_vocab.is_fallback[token_ids]), offsets)
    )
    return make_struct_array(
        **counts,
        chars_per_piece=n_chars / n_pieces,
        chars_per_byte_token=n_chars
        / np.maximum(np.diff(byte_vocab.encode(words)[1]), 1),
        fallback_share=n_fallbacks / n_pieces,
        token_entropy=_normalized_entropy(token_ids, offsets),
        script=pa.array(scripts),
        copy_cell=_compute_minhashes(words),
    )


def _compute_minhashes(words: DictionaryEncodedTexts) -> np.ndarray:
    """Return each text's MinHash over shingles of `SHINGLE_WORDS` words, or -1 if it has none."""
    distinct_hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, words.distinct), np.uint64
    )
    word_hashes = distinct_hashes[words.sequence.to_numpy()]
    shingle_hashes = word_hashes.copy()
    for shift in range(1, SHINGLE_WORDS):
        shingle_hashes *= np.uint64(0x9E3779B97F4A7C15)
        shingle_hashes[:-shift] += word_hashes[shift:]
    lengths = np.diff(words.offsets)
    minhashes = np.full(len(lengths), np.iinfo(np.uint64).max, np.uint64)
    # Mask each text's trailing shingles, which cross into the next text.
    tail_lengths = np.minimum(lengths, SHINGLE_WORDS - 1)
    shingle_hashes[expand_ranges(words.offsets[1:] - tail_lengths, tail_lengths)] = (
        np.iinfo(np.uint64).max
    )
    minhashes[lengths > 0] = np.minimum.reduceat(
        shingle_hashes, words.offsets[:-1][lengths > 0]
    )
    return minhashes.view(np.int64)


def _normalized_entropy(token_ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return each text's mean token entropy per window, as a fraction of the maximum possible.

    The last window is aligned to the end of the text and may overlap the previous one, so that all
    of a text's windows are the same size.
    """
    lengths = np.diff(offsets)
    window_sizes = np.minimum(lengths, ENTROPY_TOKENS)
    n_windows = -(-lengths // ENTROPY_TOKENS)
    text_idx = np.repeat(np.arange(len(lengths)), n_windows)
    last_start = (lengths - window_sizes)[text_idx]
    starts = offsets[text_idx] + np.minimum(
        ENTROPY_TOKENS * expand_ranges(0, n_windows), last_start
    )
    keys = (
        np.repeat(np.arange(len(text_idx)) << 32, window_sizes[text_idx])
        | token_ids[expand_ranges(starts, window_sizes[text_idx])]
    )
    keys.sort()
    key_starts = run_starts(keys)
    counts = np.diff(key_starts, append=len(keys))
    redundant_bits = np.bincount(
        text_idx[keys[key_starts] >> 32], counts * np.log2(counts), len(lengths)
    )
    max_bits = n_windows * window_sizes * np.log2(np.maximum(window_sizes, 1))
    return np.maximum(max_bits - redundant_bits, 0) / np.maximum(max_bits, 1)
