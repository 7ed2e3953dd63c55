"""Store token ids in raw binary shards, with a minimal perfect hash index on the document key.

    shards/*.bin    little-endian token ids of whole documents in key order, with no metadata
    index/*.mph     per index partition, the `perfect_hash` pilots followed by one
                    `INDEX_SLOT_DTYPE` record per key
    manifest.json   the token id dtype and the ordered lists of committed files

A document lookup takes three small reads regardless of store size: the pilot, the slot and the
token ids. The slot's fingerprint distinguishes the stored key from unknown keys that hash to it.

Each task attempt writes its own file. The manifest is written last and lists only the attempts
that Spark accepted, so a lost executor can leave an orphaned file but cannot corrupt the store.
Files are opened with `pyarrow.fs`, so that a training process can read them without Spark.
"""

from __future__ import annotations

import json
import os
import uuid
from collections.abc import Iterator
from contextlib import ExitStack
from dataclasses import dataclass
from itertools import pairwise
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
import xxhash
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, pmod, spark_partition_id, struct, xxhash64

from tidemark.errors import InputError
from tidemark.llm.batches import (
    SLICE_BYTES,
    from_byte_buffers,
    lengths_to_offsets,
    run_starts,
    slices_by_size,
    to_byte_buffers,
)
from tidemark.llm.frames import text_or_empty
from tidemark.llm.perfect_hash import (
    PILOT_DTYPE,
    bucket_count,
    compute_buckets,
    find_pilots,
    compute_slots,
)
from tidemark.llm.vocabularies import ByteLevelVocabulary, split_words
from tidemark.session import materialize, get_shuffle_partitions

END_ID = 0
KEYS_PER_PART = 2**17
MANIFEST = "manifest.json"
INDEX_SLOT_DTYPE = np.dtype(
    [("fingerprint", "<i8"), ("offset", "<i8"), ("shard", "<i4"), ("n_tokens", "<i4")]
)

_SPARK_HASH_SEED = 42


@dataclass(frozen=True)
class TokenStore:
    """A committed token store.

    `shards` holds (file, token count) pairs, and `parts` holds a (file, key count) pair for each
    index partition.
    """

    root: str
    dtype: str
    shards: list[tuple[str, int]]
    parts: list[tuple[str | None, int]]

    @classmethod
    def open(cls, root: str) -> TokenStore:
        """Open the store written to `root` by `write_token_store`."""
        with _open_input(root, MANIFEST) as file:
            return cls(root, **json.loads(file.read()))

    def get(self, key: int | str) -> np.ndarray | None:
        """Return a document's token ids, including the end id, or None if the key is not found."""
        routing_hash = xxhash.xxh64_intdigest(str(key).encode(), _SPARK_HASH_SEED)
        hashes = [
            [routing_hash],
            [xxhash.xxh64_intdigest(str(key).encode(), routing_hash)],
        ]
        routing_hash, fingerprint = np.array(hashes, np.uint64).view(np.int64)
        file_name, num_keys = self.parts[routing_hash[0] % len(self.parts)]
        if not num_keys:
            return None
        with _open_input(self.root, file_name) as file:
            pilot = _read_array(
                file, PILOT_DTYPE, compute_buckets(routing_hash, num_keys)[0], 1
            )
            slots_offset = bucket_count(num_keys) * PILOT_DTYPE.itemsize
            (slot,) = _read_array(
                file,
                INDEX_SLOT_DTYPE,
                compute_slots(fingerprint, pilot, num_keys)[0],
                1,
                slots_offset,
            )
        if slot["fingerprint"] != fingerprint[0]:
            return None
        with _open_input(self.root, self.shards[slot["shard"]][0]) as file:
            return _read_array(
                file, np.dtype(self.dtype), slot["offset"], slot["n_tokens"]
            )

    def fetch(self, keys_df: DataFrame, key_column: str = "doc_id") -> DataFrame:
        """Look up keys through the index and return one row per distinct key found.

        `start` is the document's global token offset, and `ids` holds its `n_tokens` token ids as
        little-endian unsigned 32-bit integers, regardless of the stored dtype.
        """
        num_partitions = get_shuffle_partitions(keys_df.sparkSession)
        key_ddl = f"key {keys_df.schema[key_column].dataType.simpleString()}"
        distinct_keys_df = (
            keys_df.select(col(key_column).alias("key")).dropna().distinct()
        )
        return (
            distinct_keys_df.withColumns(_index_columns(len(self.parts)))
            .repartition(num_partitions, "part")
            .sortWithinPartitions("part")
            .mapInArrow(
                self._locate, f"{key_ddl}, shard int, offset long, n_tokens int"
            )
            .repartition(num_partitions, "shard")
            .sortWithinPartitions("shard", "offset")
            .mapInArrow(self._load, f"{key_ddl}, start long, n_tokens long, ids binary")
            .withColumnRenamed("key", key_column)
        )

    def _locate(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, batch in _split_batches_by_column(batches, "part"):
            file_name, num_keys = self.parts[part]
            if not num_keys:
                continue
            with _open_input(self.root, file_name) as file:
                pilots = _read_array(file, PILOT_DTYPE, 0, bucket_count(num_keys))
                slots = _read_array(file, INDEX_SLOT_DTYPE, 0, num_keys, pilots.nbytes)
            fingerprints = batch["fingerprint"].to_numpy()
            routing_hashes = batch["route"].to_numpy()
            candidates = slots[
                compute_slots(
                    fingerprints,
                    pilots[compute_buckets(routing_hashes, num_keys)],
                    num_keys,
                )
            ]
            locations = {
                field: candidates[field].copy()
                for field in ("shard", "offset", "n_tokens")
            }
            location_batch = pa.record_batch({"key": batch["key"], **locations})
            yield location_batch.filter(candidates["fingerprint"] == fingerprints)

    def _load(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        dtype = np.dtype(self.dtype)
        shard_offsets = lengths_to_offsets(
            [num_tokens for _, num_tokens in self.shards]
        )
        for shard, batch in _split_batches_by_column(batches, "shard"):
            offsets, token_counts = batch["offset"].to_numpy(), np.asarray(
                batch["n_tokens"], np.int64
            )
            with _open_input(self.root, self.shards[shard][0]) as file:
                for chunk in slices_by_size(
                    lengths_to_offsets(token_counts), SLICE_BYTES
                ):
                    token_arrays = [
                        _read_array(file, dtype, *span)
                        for span in zip(offsets[chunk], token_counts[chunk])
                    ]
                    flat_ids = np.concatenate(token_arrays, dtype="<u4")
                    ids = from_byte_buffers(
                        flat_ids,
                        flat_ids.itemsize * lengths_to_offsets(token_counts[chunk]),
                    )
                    global_offsets = shard_offsets[shard] + offsets[chunk]
                    columns = [
                        batch["key"][chunk],
                        global_offsets,
                        token_counts[chunk],
                        ids.cast(pa.binary()),
                    ]
                    yield pa.record_batch(columns, ["key", "start", "n_tokens", "ids"])


def write_token_store(
    docs: DataFrame,
    root: str,
    vocabulary: ByteLevelVocabulary | None = None,
    end_id: int = END_ID,
    key_column: str = "doc_id",
    text_column: str = "text",
    keys_per_part: int = KEYS_PER_PART,
) -> TokenStore:
    """Tokenize every text, append `end_id`, and write a new store to the shared directory `root`.

    Keys are integers or strings. A null or empty text is stored as just the end id. Every row is
    written, including duplicates, with null keys first and ties broken by a hash of the text. The
    index points to the first row for each key and excludes null keys. Empty input gives an empty
    store, other columns are ignored, and an existing store is never overwritten.
    """
    filesystem, path = _resolve_filesystem(root)
    if filesystem.get_file_info(f"{path}/{MANIFEST}").is_file:
        raise InputError(f"{root} already holds a token store")
    for folder in ("shards", "index"):
        filesystem.create_dir(f"{path}/{folder}")
    vocabulary = vocabulary or ByteLevelVocabulary()

    texts_df = docs.select(col(key_column).alias("key"), col(text_column).alias("text"))
    locations_df = materialize(
        _write_shards(texts_df, root, vocabulary, end_id), "token-places"
    )
    # Safe to collect: these lists have one entry per file, not per document.
    shard_stats = (
        locations_df.groupBy("task", "file")
        .agg(F.sum("n_tokens"), F.count("key"))
        .collect()
    )
    shard_stats.sort()
    parts = [(None, 0)] * (
        sum(num_keys for *_, num_keys in shard_stats) // keys_per_part + 1
    )
    task_ids = np.array([row.task for row in shard_stats])
    for part, file_name, num_keys in _write_index(
        locations_df, root, task_ids, len(parts)
    ).collect():
        parts[part] = (file_name, num_keys)

    shards = [(file_name, num_tokens) for _, file_name, num_tokens, _ in shard_stats]
    manifest = {
        "dtype": vocabulary.dtype.newbyteorder("<").str,
        "shards": shards,
        "parts": parts,
    }
    with _open_output(root, MANIFEST) as file:
        file.write(json.dumps(manifest).encode())
    return TokenStore.open(root)


def _write_shards(
    texts_df: DataFrame, root: str, vocabulary: ByteLevelVocabulary, end_id: int
) -> DataFrame:
    """Write one shard per key range and return the location of each document."""
    broadcast_vocabulary = texts_df.sparkSession.sparkContext.broadcast(vocabulary)

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with ExitStack() as stack:
            file, tokens_written = None, 0
            for batch in batches:
                if file is None:
                    file_name = (
                        f"shards/{batch['task'][0].as_py():06d}-{uuid.uuid4().hex}.bin"
                    )
                    file = stack.enter_context(_open_output(root, file_name))
                for chunk in slices_by_size(
                    to_byte_buffers(batch["text"])[1], SLICE_BYTES
                ):
                    words = split_words(batch["text"][chunk], byte_level=True)
                    ids, offsets = broadcast_vocabulary.value.encode(words)
                    ids = np.insert(ids, offsets[1:], end_id)
                    file.write(ids.astype(ids.dtype.newbyteorder("<"), copy=False))
                    token_counts = np.diff(offsets).astype(np.int32) + 1
                    yield pa.record_batch(
                        {
                            "key": batch["key"][chunk],
                            "task": batch["task"][chunk],
                            "file": pa.repeat(file_name, len(token_counts)),
                            "offset": tokens_written
                            + lengths_to_offsets(token_counts)[:-1],
                            "n_tokens": token_counts,
                        }
                    )
                    tokens_written += len(ids)

    # Salt with the source partition id: it spreads heavily duplicated rows and is stable on retry.
    salted_df = texts_df.withColumns(
        {"tie": xxhash64("text"), "origin": spark_partition_id()}
    )
    sorted_df = salted_df.repartitionByRange("key", "tie", "origin")
    sorted_df = sorted_df.sortWithinPartitions("key", "tie").select(
        "key", text_or_empty("text").alias("text"), spark_partition_id().alias("task")
    )
    key_ddl = f"key {texts_df.schema['key'].dataType.simpleString()}"
    return sorted_df.mapInArrow(
        write_shard, f"{key_ddl}, task int, file string, offset long, n_tokens int"
    )


def _write_index(
    locations_df: DataFrame, root: str, task_ids: np.ndarray, num_parts: int
) -> DataFrame:
    """Write each index partition and return its file name and key count.

    `task_ids` holds the sorted ids of the tasks that wrote the shards.
    """

    def write_partition(entries: pa.Table) -> pa.Table:
        routing_hashes = entries["route"].to_numpy()
        fingerprints = entries["fingerprint"].to_numpy()
        pilots = find_pilots(routing_hashes, fingerprints)
        slots = np.empty(len(entries), INDEX_SLOT_DTYPE)
        slot_indices = compute_slots(
            fingerprints,
            pilots[compute_buckets(routing_hashes, len(entries))],
            len(entries),
        )
        for field in ("fingerprint", "offset", "n_tokens"):
            slots[field][slot_indices] = entries[field].to_numpy()
        slots["shard"][slot_indices] = np.searchsorted(
            task_ids, entries["task"].to_numpy()
        )
        part = entries["part"][0].as_py()
        file_name = f"index/{part:06d}-{uuid.uuid4().hex}.mph"
        with _open_output(root, file_name) as file:
            file.write(pilots.tobytes() + slots.tobytes())
        return pa.table({"part": [part], "file": [file_name], "keys": [len(entries)]})

    first_location = F.min(struct("task", "offset", "n_tokens")).alias("first")
    entries_df = (
        locations_df.dropna(subset="key")
        .groupBy("key")
        .agg(first_location)
        .select("key", "first.*")
    )
    entries_df = entries_df.withColumns(_index_columns(num_parts)).drop("key")
    return entries_df.groupBy("part").applyInArrow(
        write_partition, "part long, file string, keys long"
    )


def _index_columns(num_parts: int) -> dict[str, Column]:
    """Return a key's routing hash, fingerprint (seeded by that hash) and partition as columns."""
    key_string = col("key").cast("string")
    routing_hash = xxhash64(key_string)
    return {
        "route": routing_hash,
        "fingerprint": xxhash64(key_string, key_string),
        "part": pmod(routing_hash, num_parts),
    }


def _split_batches_by_column(
    batches: Iterator[pa.RecordBatch], column: str
) -> Iterator[tuple[int, pa.RecordBatch]]:
    for batch in batches:
        values = batch[column].to_numpy()
        for start, end in pairwise([*run_starts(values), len(values)]):
            yield values[start], batch[start:end]


def _resolve_filesystem(root: str) -> tuple[fs.FileSystem, str]:
    uri = (
        root.replace("s3a://", "s3://", 1)
        if urlparse(root).scheme
        else os.path.abspath(root)
    )
    return fs.FileSystem.from_uri(uri)


def _open_input(root: str, file_name: str) -> pa.NativeFile:
    filesystem, path = _resolve_filesystem(root)
    return filesystem.open_input_file(f"{path}/{file_name}")


def _open_output(root: str, file_name: str) -> pa.NativeFile:
    filesystem, path = _resolve_filesystem(root)
    return filesystem.open_output_stream(f"{path}/{file_name}")


def _read_array(
    file: pa.NativeFile, dtype: np.dtype, start: int, count: int, byte_offset: int = 0
) -> np.ndarray:
    """Read `count` items from index `start` of an array stored at `byte_offset` in the file."""
    item_size = dtype.itemsize
    return np.frombuffer(
        file.read_at(int(count) * item_size, byte_offset + int(start) * item_size),
        dtype,
    )
