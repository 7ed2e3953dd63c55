"""Splits a corpus into short segments, keyed so that identical byte windows always share a key.

Each window has a *core* (its minimizer): the lowest-hash substring that is `slack` bytes shorter
than the window. Identical windows have the same core at the same offset, and adjacent windows
usually share a core. A *segment* is a run of windows with the same core. It is identified by a
digest of its bytes and stored as the core's digest plus the bytes to its `left` and `right`. A core
that occurs only once in the corpus cannot be part of a duplicate, so its segment is safe to drop.

See Schleimer, Wilkerson and Aiken, "Winnowing: local algorithms for document fingerprinting", 2003.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat_ws,
    count,
    greatest,
    inline,
    lit,
    octet_length,
    sequence,
    sha2,
    struct,
    substring,
    transform,
    unhex,
)

from tidemark.llm.batches import (
    lengths_to_offsets,
    run_starts,
    make_struct_array,
    to_byte_buffers,
    text_udf,
)
from tidemark.operators.joins import prepare_for_skew_join
from tidemark.session import materialize

DIGEST_BYTES = 16
# Maximum number of candidate core positions per window. Each split divides this by the fan-out.
MAX_CORE_POSITIONS = 256
CORE_FANOUT = 16

_WINDOW_BATCH_SIZE = 2**15
_HASH_BASE = 0x9E3779B97F4A7C15
_POSITION_FIELDS = {"start": pa.int32(), "lead": pa.int16(), "windows": pa.int16()}
_RUNS_TYPE = pa.list_(
    pa.struct({"hash": pa.int64(), "segment": pa.binary(), **_POSITION_FIELDS})
)
_SEGMENT_PART_FIELDS = dict.fromkeys(["core", "left", "right"], pa.binary())
_SEGMENTS_TYPE = pa.list_(
    pa.struct({"segment": pa.binary(), "copies": pa.int64(), **_SEGMENT_PART_FIELDS})
)


def get_initial_slack(window_size: int) -> int:
    """Return the window size minus the core size in bytes, always one less than a power of two."""
    return (
        min(MAX_CORE_POSITIONS, 2 ** max((2 * window_size // 3).bit_length() - 1, 0))
        - 1
    )


def find_shared_segments(
    texts: DataFrame, window_size: int
) -> tuple[DataFrame, DataFrame]:
    """Find the segments of binary `texts` (row_key, text) whose core may occur more than once.

    Returns the `start` of each occurrence, and each distinct segment with its number of `copies`.
    Only one occurrence per segment is extracted from its text. All these tables grow with the
    corpus, so none of them is broadcast.
    """
    slack = get_initial_slack(window_size)
    find_runs_udf = text_udf(
        lambda batch: _find_core_runs(batch, window_size, slack), _RUNS_TYPE
    )
    runs = texts.select("row_key", find_runs_udf("text").alias("runs"))
    runs = materialize(runs.select("row_key", inline("runs")), "runs")
    shared_hashes = prepare_for_skew_join(
        runs.groupBy("hash").count().filter("count > 1").select("hash")
    )
    occurrences = materialize(
        runs.join(shared_hashes, "hash", "left_semi").drop("hash"), "shared-runs"
    )

    first_occurrence = F.min(struct("row_key", *_POSITION_FIELDS)).alias("example")
    runs_to_extract = (
        occurrences.groupBy("segment")
        .agg(count("*").alias("copies"), first_occurrence)
        .select("segment", "copies", "example.*")
        .groupBy("row_key")
        .agg(collect_list(struct("segment", "copies", *_POSITION_FIELDS)).alias("runs"))
    )
    extract_udf = text_udf(
        lambda *batch: _extract_segments(*batch, window_size, slack), _SEGMENTS_TYPE
    )
    extracted = texts.join(prepare_for_skew_join(runs_to_extract), "row_key").select(
        extract_udf("text", "runs").alias("segments")
    )
    return occurrences.select("segment", "row_key", "start"), extracted.select(
        inline("segments")
    )


def narrowed(segments: DataFrame, slack: int) -> tuple[DataFrame, int]:
    """Split segments into subsegments with longer cores, and return them with the remaining slack.

    Each subsegment records its parent segment (`whole`) and its `start` offset there. Windows with
    the core at a similar offset also share the adjacent bytes. Extending the core with those bytes
    partitions the segments of a skewed core by context. At zero slack a core is its entire window,
    so it has only one distinct segment.
    """
    step = max((slack + 1) // CORE_FANOUT, 1)
    left_len = octet_length("left")
    right_len = octet_length("right")

    def build_subsegment(prefix_len: Column) -> Column:
        suffix_len = slack + 1 - step - prefix_len
        start = greatest(left_len - prefix_len - step + 1, lit(0))
        context = substring("left", left_len - prefix_len + 1, prefix_len), substring(
            "right", 1, suffix_len
        )
        core = _digest("core", *context)
        return struct(
            start.alias("start"),
            core.alias("core"),
            substring("left", start + 1, left_len - prefix_len - start).alias("left"),
            substring("right", suffix_len + 1, lit(step - 1)).alias("right"),
        )

    prefix_lengths = F.filter(
        sequence(lit(0), lit(slack), lit(step)),
        lambda prefix_len: (prefix_len <= left_len)
        & (slack + 1 - step - prefix_len <= right_len),
    )
    parent = col("segment").alias("whole")
    subsegments = segments.select(
        parent, "copies", inline(transform(prefix_lengths, build_subsegment))
    )
    return subsegments.withColumn("segment", _digest("left", "core", "right")), step - 1


def _digest(*parts: Column | str) -> Column:
    return substring(
        unhex(sha2(concat_ws(":", *map(F.hex, parts)), 256)), 1, DIGEST_BYTES
    )


def _rolling_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """Compute a polynomial hash of every `width`-byte substring by repeated doubling."""
    byte_hashes = (data + np.uint64(1)) * np.uint64(_HASH_BASE)
    hashes, length = byte_hashes, 1
    for bit in f"{width:b}"[1:]:
        hashes = (
            hashes[:-length] * np.uint64(pow(_HASH_BASE, length, 2**64))
            + hashes[length:]
        )
        length *= 2
        if bit == "1":
            hashes = hashes[:-1] * np.uint64(_HASH_BASE) + byte_hashes[length:]
            length += 1
    return hashes


def _iter_core_changes(
    data: np.ndarray, window_size: int, slack: int
) -> Iterator[np.ndarray]:
    """Yield each batch's core changes as three rows: window offsets, core offsets and hashes."""
    positions = np.arange(_WINDOW_BATCH_SIZE + slack, dtype=np.uint64)
    position_mask = np.uint64(2 * _WINDOW_BATCH_SIZE - 1)
    for batch_start in range(0, len(data) - window_size + 1, _WINDOW_BATCH_SIZE):
        batch = data[batch_start : batch_start + _WINDOW_BATCH_SIZE + window_size - 1]
        hashes = _rolling_hashes(batch, window_size - slack)
        minimizers = hashes & ~position_mask | positions[: len(hashes)]
        for shift in (2**power for power in range(slack.bit_length())):
            minimizers = np.minimum(minimizers[:-shift], minimizers[shift:])
        windows = run_starts(minimizers)
        cores = (minimizers[windows] & position_mask).view(np.int64)
        yield np.stack(
            [batch_start + windows, batch_start + cores, hashes[cores].view(np.int64)]
        )


def _find_core_runs(texts: pa.Array, window_size: int, slack: int) -> pa.Array:
    """Find each text's runs of windows sharing a core. `lead` is the core's offset in the run."""
    data, offsets = to_byte_buffers(texts)
    changes = np.hstack(
        [np.empty((3, 0), np.int64), *_iter_core_changes(data, window_size, slack)]
    )
    windows, cores, hashes = changes[:, run_starts(changes[1])]
    starts = np.union1d(windows, offsets[offsets < len(data)])
    text_idx = np.searchsorted(offsets, starts, "right") - 1
    counts = (
        np.minimum(
            np.append(starts, len(data))[1:], offsets[text_idx + 1] - window_size + 1
        )
        - starts
    )
    starts = starts[counts > 0]
    text_idx = text_idx[counts > 0]
    counts = counts[counts > 0]
    run_idx = np.searchsorted(windows, starts, "right") - 1
    buffer = data.tobytes()
    bounds = zip(starts.tolist(), (starts + counts + window_size - 1).tolist())
    runs = make_struct_array(
        hash=hashes[run_idx],
        segment=pa.array(
            [xxhash.xxh3_128_digest(buffer[a:b]) for a, b in bounds], pa.binary()
        ),
        start=starts - offsets[text_idx],
        lead=cores[run_idx] - starts,
        windows=counts,
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(text_idx, np.arange(len(texts) + 1)), runs
    )


def _extract_segments(
    texts: pa.Array, runs: pa.Array, window_size: int, slack: int
) -> pa.Array:
    """Extract the segments for the given runs from each text."""
    data, offsets = to_byte_buffers(texts)
    segment, copies, *position_fields = runs.flatten().flatten()
    start, lead, windows = (
        column.to_numpy().astype(np.int64) for column in position_fields
    )
    runs_per_text = runs.value_lengths().to_numpy()
    start += np.repeat(offsets[:-1], runs_per_text)
    buffer = data.tobytes()
    core_start = start + lead
    core_end = start + lead + window_size - slack

    def slice_bytes(starts: np.ndarray, ends: np.ndarray) -> list[bytes]:
        return [buffer[begin:end] for begin, end in zip(starts.tolist(), ends.tolist())]

    segments = make_struct_array(
        segment=segment,
        copies=copies,
        core=pa.array(
            list(map(xxhash.xxh3_128_digest, slice_bytes(core_start, core_end)))
        ),
        left=pa.array(slice_bytes(start, core_start)),
        right=pa.array(slice_bytes(core_end, start + windows - 1 + window_size)),
    )
    return pa.ListArray.from_arrays(lengths_to_offsets(runs_per_text), segments)
