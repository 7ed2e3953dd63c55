"""Exact substring deduplication: removes long byte sequences that occur more than once in a corpus.

1. `segments` extracts candidate segments, keyed so that identical windows share a key. Identical
   segments are deduplicated and counted, and hot keys are split, so common passages cause no skew.
2. The distinct segments are hash-partitioned into buckets by key, and each bucket into shards. A
   task builds the Burrows-Wheeler transform (BWT) of a shard.
3. Another task merges a bucket's BWTs by interleave refinement (`bwt`). Suffixes that share a
   window as a prefix form an interval; an interval with at least two occurrences is a duplicate.
4. Duplicate windows are joined back to their documents, merged into spans and removed.

See Lee et al., "Deduplicating training data makes language models better", 2022.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    decode,
    encode,
    get,
    lit,
    octet_length,
    pmod,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from tidemark.llm import bwt
from tidemark.llm.batches import lengths_to_offsets, expand_ranges, to_byte_buffers
from tidemark.llm.frames import (
    attach,
    row_key,
    unique_column_name,
    materialize_lookup,
    text_as_bytes,
)
from tidemark.llm.segments import (
    DIGEST_BYTES,
    get_initial_slack,
    narrowed,
    find_shared_segments,
)
from tidemark.session import (
    materialize,
    materialize_with_metrics,
    get_shuffle_partitions,
)

MIN_BYTES = 400
BUCKET_SYMBOLS = 2**18
SHARDS = 2

# A BWT is mostly runs, which an entropy coder compresses far better than the shuffle codec does.
_CODEC = "zstd"
_SPANS_TYPE = "array<struct<start: int, end: int>>"
_SHARD_SCHEMA = (
    "bucket long, shard long, preceding binary,"
    " strings array<struct<segment: binary, copies: long, length: long, width: long>>"
)


def remove_duplicate_substrings(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    id_column: str = "doc_id",
    text_column: str = "text",
    bucket_symbols: int = BUCKET_SYMBOLS,
    shards: int = SHARDS,
) -> DataFrame:
    """Add `removed_spans`, the duplicate ranges, and `kept_bytes`, the remaining UTF-8 bytes.

    A byte is removed if it is part of a `min_bytes`-long substring that also occurs elsewhere in
    any text, including overlapping occurrences. All occurrences are removed, and duplicate rows
    count as separate copies. Spans are maximal, sorted byte ranges (end exclusive). They may split
    a character, so `kept_bytes` is binary. Null, empty and shorter texts have no spans, and empty
    input returns no rows. `bucket_symbols` and `shards` affect only task size, not the result.
    """
    join_key = row_key(id_column, text_column)
    text = text_as_bytes(text_column)
    occurrences, segments = find_shared_segments(
        docs.select(join_key, text.alias("text")), min_bytes
    )
    repeats = _find_repeated_windows(
        segments, get_initial_slack(min_bytes), bucket_symbols, shards
    )
    duplicate_spans = occurrences.join(repeats, "segment").select(
        "row_key",
        struct(
            (col("start") + col("first")).alias("start"),
            (col("start") + col("last") + min_bytes).alias("end"),
        ).alias("span"),
    )
    spans = duplicate_spans.groupBy("row_key").agg(
        sort_array(collect_set("span")).alias("spans")
    )
    spans = spans.select("row_key", _joined(col("spans")).alias("spans"))

    lookup_column = unique_column_name(docs, "_found")
    with_spans = attach(
        docs,
        join_key,
        materialize_lookup(spans, "spans", 32 * F.size("spans")),
        lookup_column,
    )
    removed_spans = coalesce(col(lookup_column)["spans"], array().cast(_SPANS_TYPE))
    kept_bytes = _bytes_outside_spans(text, removed_spans)
    return with_spans.withColumns(
        {"removed_spans": removed_spans, "kept_bytes": kept_bytes}
    ).drop(lookup_column)


def _find_repeated_windows(
    segments: DataFrame, slack: int, max_symbols: int, shards: int
) -> DataFrame:
    """Return the runs of duplicate windows in each `segment` as `first` and `last` offsets.

    A core is skewed if it has multiple segments totalling more than `max_symbols` symbols. Those
    segments are split and searched recursively. Each split reduces the slack, and no core is skewed
    at zero slack, so the recursion terminates.
    """
    size = F.sum(octet_length("left") + octet_length("right") + DIGEST_BYTES + 1)
    segments, (total_symbols,) = materialize_with_metrics(
        segments, "segments", zeroifnull(size)
    )
    core_sizes = segments.groupBy("core").agg(
        size.alias("size"), count("*").alias("strings")
    )
    skewed_cores = core_sizes.filter(
        (col("size") > max_symbols) & (col("strings") > 1)
    ).select("core")
    skewed_cores = materialize_lookup(skewed_cores, "crowded-cores")
    non_skewed = segments.join(skewed_cores, "core", "left_anti")
    repeats = _build_and_merge_shards(
        non_skewed, slack + DIGEST_BYTES, total_symbols // max_symbols + 1, shards
    )
    if not skewed_cores.isEmpty():
        subsegments, slack = narrowed(
            segments.join(skewed_cores, "core", "left_semi").distinct(), slack
        )
        copies = F.sum("copies").alias("copies")
        deduped = subsegments.groupBy("segment", "core", "left", "right").agg(copies)
        sub_repeats = subsegments.join(
            _find_repeated_windows(deduped, slack, max_symbols, shards), "segment"
        )
        repeats = repeats.union(
            sub_repeats.selectExpr("whole", "start + first", "start + last")
        )
    return materialize(repeats.distinct(), "repeats")


def _build_and_merge_shards(
    segments: DataFrame, width: int, num_buckets: int, shards: int
) -> DataFrame:
    """Build each shard's BWT and merge them by bucket. `width` is the window size in symbols."""
    num_partitions = get_shuffle_partitions(segments.sparkSession)
    bucket = pmod(xxhash64("core"), num_buckets)
    shard = pmod(xxhash64("segment"), shards)
    bucketed = segments.withColumns(
        {"bucket": bucket, "shard": shard, "width": lit(width)}
    )
    by_shard = bucketed.repartition(num_partitions, "bucket", "shard").groupBy(
        "bucket", "shard"
    )
    by_bucket = (
        by_shard.applyInArrow(_build_shard_bwt, _SHARD_SCHEMA)
        .repartition(num_partitions, "bucket")
        .groupBy("bucket")
    )
    return by_bucket.applyInArrow(_merge_shards, "segment binary, first int, last int")


def _build_shard_bwt(segments: pa.Table) -> pa.Table:
    """Build one shard's BWT. Cores are encoded as digests, using symbols outside the byte range."""
    buffers = [
        to_byte_buffers(segments[name].combine_chunks())
        for name in ("left", "core", "right")
    ]
    lengths = sum(np.diff(offsets) for _, offsets in buffers) + 1
    symbols = np.zeros(lengths.sum(), np.uint16)
    write_offsets = lengths_to_offsets(lengths)[:-1]
    for (data, offsets), first_symbol in zip(buffers, (1, 257, 1)):
        symbols[expand_ranges(write_offsets, np.diff(offsets))] = data + np.uint16(
            first_symbol
        )
        write_offsets += np.diff(offsets)
    strings = pa.StructArray.from_arrays(
        [
            segments["segment"].combine_chunks(),
            segments["copies"].combine_chunks(),
            lengths,
            segments["width"].combine_chunks().cast(pa.int64()),
        ],
        ["segment", "copies", "length", "width"],
    )
    return pa.table(
        {
            "bucket": segments["bucket"][:1],
            "shard": segments["shard"][:1],
            "preceding": [pa.compress(bwt.transform(symbols), _CODEC, asbytes=True)],
            "strings": pa.ListArray.from_arrays([0, len(strings)], strings),
        }
    )


def _merge_shards(built: pa.Table) -> pa.Table:
    """Merge a bucket's BWTs and find duplicate windows from the longest common prefixes (LCP)."""
    blobs = (
        pa.input_stream(blob.as_buffer(), _CODEC).read() for blob in built["preceding"]
    )
    shards = [bwt.Shard(np.frombuffer(blob, np.uint16)) for blob in blobs]
    strings = built["strings"].combine_chunks().flatten()
    copies, lengths, widths = (field.to_numpy() for field in strings.flatten()[1:])
    interleave, lcp = bwt.merge(shards, int(widths.max()))
    merged_rows = np.concatenate(
        [
            np.flatnonzero(interleave == shard_idx)[
                shard.rows_in_text_order(
                    shard_strings.values.field("length").to_numpy()
                )
            ]
            for shard_idx, (shard, shard_strings) in enumerate(
                zip(shards, built["strings"])
            )
        ]
    )

    window_counts = lengths - widths
    string_idx = np.repeat(np.arange(len(window_counts)), window_counts)
    window_idx = expand_ranges(0, window_counts)
    row_idx = merged_rows[lengths_to_offsets(lengths)[string_idx] + window_idx]
    max_lcp = np.maximum(lcp[row_idx], np.append(lcp, 0)[row_idx + 1])
    is_duplicate = (max_lcp >= widths[string_idx]) | (copies[string_idx] > 1)
    is_run_start = is_duplicate & ((window_idx == 0) | ~np.roll(is_duplicate, 1))
    is_run_end = is_duplicate & (
        (window_idx == window_counts[string_idx] - 1) | ~np.roll(is_duplicate, -1)
    )
    return pa.table(
        {
            "segment": strings.field("segment").take(string_idx[is_run_start]),
            "first": window_idx[is_run_start].astype(np.int32),
            "last": window_idx[is_run_end].astype(np.int32),
        }
    )


def _joined(spans: Column) -> Column:
    """Merge overlapping or adjacent spans. Both starts and ends must be in ascending order."""
    first_spans = F.filter(
        spans, lambda span, i: (i == 0) | (span.start > get(spans, i - 1).end)
    )
    last_spans = F.filter(
        spans, lambda span, i: coalesce(span.end < get(spans, i + 1).start, lit(True))
    )
    return zip_with(
        first_spans, last_spans, lambda first, last: first.withField("end", last.end)
    )


def _bytes_outside_spans(data: Column, spans: Column) -> Column:
    """Return `data` with the given byte spans removed."""

    def concat_gaps(content: Column) -> Column:
        starts = concat(array(lit(0)), spans["end"])
        ends = concat(spans["start"], array(octet_length(content)))
        gaps = zip_with(
            starts, ends, lambda start, end: substring(content, start + 1, end - start)
        )
        # Latin-1 maps every byte to a character, so the gaps can be concatenated as strings.
        joined = array_join(transform(gaps, lambda gap: decode(gap, "ISO-8859-1")), "")
        return encode(joined, "ISO-8859-1")

    # Wrap `data` in a single-element array so it is evaluated once rather than once per gap.
    return when(F.size(spans) == 0, data).otherwise(
        transform(array(data), concat_gaps)[0]
    )
