"""Queries that run each corpus operator with default settings on the tables in an input directory.

The tables are `documents` (doc_id, text, lang, optionally source), `benchmark` (item_id, text),
`labels` (doc_id, quality) and `conversations` (conv_id, turn, role, text). Where an operator
returns full documents, these queries return counts and digests instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    col,
    collect_list,
    concat_ws,
    crc32,
    isnull,
    length,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
    sort_array,
    struct,
    transform,
)

from tidemark.llm.chat_layouts import normalize_turns, group_turns
from tidemark.llm.chat_template import (
    format_chats,
    extract_loss_span_texts,
    parse_turns,
)
from tidemark.llm.classifier import score_quality, train_quality_classifier
from tidemark.llm.decontamination import find_overlaps
from tidemark.llm.fertility import (
    COUNT_COLUMNS,
    METRIC_LIMITS,
    evaluate_quality,
    measure_fertility,
)
from tidemark.llm.frames import text_or_empty
from tidemark.llm.language_id import identify_languages, train_language_models
from tidemark.llm.personal_data import PII_KINDS, find_personal_data
from tidemark.llm.pieces import sample_pieces
from tidemark.llm.repeats import remove_duplicate_substrings
from tidemark.llm.simhash import find_near_duplicate_groups
from tidemark.llm.token_store import write_token_store
from tidemark.llm.vocabularies import ByteLevelVocabulary
from tidemark.session import new_scratch_path

QUALITY_THRESHOLD = 0.3


def read_table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Read the table at `<input_dir>/<name>.parquet`."""
    return spark.read.parquet(f"{str(input_dir).rstrip('/')}/{name}.parquet")


def benchmark_overlaps(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the pairs of documents and benchmark items that share a passage."""
    docs = read_table(spark, input_dir, "documents")
    return find_overlaps(docs, read_table(spark, input_dir, "benchmark"))


def simhash_groups(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's hex SimHash fingerprint and near-duplicate group."""
    groups = find_near_duplicate_groups(read_table(spark, input_dir, "documents"))
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def personal_data_spans(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's PII spans, plus counts and a digest of the unobfuscated ones."""

    def serialize_spans(spans: Column) -> Column:
        entries = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(entries, ",")

    def count_plain_spans(kind: str) -> Column:
        return size(F.filter(plain_spans, lambda span: span.kind == kind)).cast("long")

    plain_spans = F.filter("spans", lambda span: ~span.disguised)
    return find_personal_data(read_table(spark, input_dir, "documents")).select(
        "doc_id",
        *(count_plain_spans(kind).alias(f"n_{kind}") for kind in PII_KINDS),
        sha2(serialize_spans(plain_spans), 256).alias("base_sha256"),
        serialize_spans(col("spans")).alias("spans"),
    )


def stored_token_ids(spark: SparkSession, input_dir: str) -> DataFrame:
    """Write a token store to scratch space, and read each document back through its index."""
    docs = read_table(spark, input_dir, "documents")
    vocabulary = ByteLevelVocabulary(special_as_text=False)
    store = write_token_store(docs, new_scratch_path(spark, "tokens"), vocabulary)
    return store.fetch(docs).withColumn("ids_crc32", crc32("ids")).drop("ids")


def fertility_verdicts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's counts, quality filter result and underlying metrics."""
    docs = read_table(spark, input_dir, "documents")
    docs = docs.select("doc_id", "text", "lang", *{"source"}.intersection(docs.columns))
    evaluated = evaluate_quality(measure_fertility(docs).drop("text"))
    return evaluated.select(
        "doc_id", *COUNT_COLUMNS, "base_failed", "kept", "script", *METRIC_LIMITS
    )


def predicted_languages(spark: SparkSession, input_dir: str) -> DataFrame:
    """Predict each document's language, training on 75% of documents. The rest are `held_out`."""
    docs = read_table(spark, input_dir, "documents").withColumn(
        "held_out", _assign_fold(4) == 2
    )
    predicted = identify_languages(
        docs, train_language_models(docs.filter("not held_out"))
    )
    return predicted.select("doc_id", "held_out", "lang_pred", "score", "bits_per_byte")


def formatted_conversations(spark: SparkSession, input_dir: str) -> DataFrame:
    """Format each conversation as ChatML with its loss mask, splitting long ones into parts."""
    return format_chats(
        group_turns(read_table(spark, input_dir, "conversations"))
    ).drop("turns")


def compute_chat_digests(records: DataFrame) -> DataFrame:
    """Format JSON records (conv_id, part, record) and compute counts and digests per conversation.

    A SHA-256 digest cannot be combined from partial results, so unlike the formatting step, this
    query aggregates each conversation's text into a single row.
    """
    formatted = format_chats(normalize_turns(records))
    turn_texts = transform(
        "read", lambda turn: concat_ws("\n", turn.role, turn.text, lit(""))
    )
    loss_span_texts = extract_loss_span_texts(col("formatted"), col("loss_spans"))
    parts = formatted.withColumn("read", parse_turns(col("formatted"))).select(
        "conv_id",
        size("read").alias("n_turns"),
        length("formatted").alias("length"),
        struct(
            isnull("part"),
            "part",
            array_join(turn_texts, "").alias("said"),
            array_join(loss_span_texts, "").alias("trained"),
        ).alias("texts"),
    )
    conversations = parts.groupBy("conv_id").agg(
        F.sum("n_turns").alias("n_turns"),
        F.sum("length").alias("formatted_chars"),
        sort_array(collect_list("texts")).alias("texts"),
    )
    loss_text = array_join("texts.trained", "")
    return conversations.select(
        "conv_id",
        "n_turns",
        sha2(array_join("texts.said", ""), 256).alias("turns_sha256"),
        length(loss_text).cast("long").alias("loss_chars"),
        sha2(loss_text, 256).alias("loss_sha256"),
        "formatted_chars",
    )


def repeated_bytes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count each document's bytes in duplicate substrings of 400+ bytes, and hash the remainder."""
    n_removed = aggregate(
        "removed_spans", lit(0), lambda acc, span: acc + span.end - span.start
    )
    return remove_duplicate_substrings(
        read_table(spark, input_dir, "documents")
    ).select(
        "doc_id",
        octet_length(text_or_empty("text")).cast("long").alias("n_bytes"),
        n_removed.cast("long").alias("n_removed"),
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def sampled_pieces(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return a sampled segmentation of each document and whether it decodes losslessly."""
    encoded = sample_pieces(read_table(spark, input_dir, "documents"))
    return encoded.select("doc_id", "piece_ids", "n_pieces", "lossless")


def quality_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Score each document's quality, training on 80% of the labels. The rest are `held_out`."""
    docs = read_table(spark, input_dir, "documents")
    held_out = _assign_fold(5) == 0
    model = train_quality_classifier(
        docs, read_table(spark, input_dir, "labels").filter(~held_out)
    )
    predicted = (col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted")
    return score_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted
    )


def _assign_fold(num_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % num_folds
