"""Run vectorized NumPy kernels over a DataFrame of blocks.

A block is a row with two arrays: `rows`, structs of a time followed by numeric features, and
`models`. A *lane* is one model paired with its block's rows. Lanes of similar length are stacked
into one array to amortize NumPy call overhead across hundreds of panels. A lane's padding
depends only on its own length, so its result is independent of the other lanes in its stack.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tidemark.functions.hashing import splitmix64_mix
from tidemark.sources.schemas import Schema, to_ddl

Arrays = dict[str, np.ndarray]

MODEL_KEY = ("panel_id", "model_id")

# Large enough to amortize call overhead, small enough to fit in the CPU cache.
_ROWS_PER_STACK = 2**15

# Scaled values are clipped to this bound so that their squares do not overflow. Out-of-range rows
# are scored and labelled using the clipped values.
MAX_ABS_VALUE = 1e100


@dataclass(frozen=True)
class Lanes:
    """A stack of lanes padded to the same length.

    `values` has shape lanes x features x positions, scaled by each model's `centers` and `scales`.
    `valid` is a lanes x positions mask that is false on padding, and `row_hashes` holds a hash of
    each position's time. Other columns are accessed as `lanes[name]`.
    """

    values: np.ndarray
    valid: np.ndarray
    columns: Arrays
    row_hashes: np.ndarray | None = None

    def __getitem__(self, name: str) -> np.ndarray:
        return self.columns[name]

    def __len__(self) -> int:
        return len(self.valid)

    def updated(self, columns: Arrays) -> Lanes:
        """Return a copy with `columns` added or replaced."""
        return replace(self, columns=self.columns | columns)

    def only(self, index: np.ndarray | slice) -> Lanes:
        """Return the lanes selected by `index`."""
        columns = {name: array[index] for name, array in self.columns.items()}
        return Lanes(
            self.values[index], self.valid[index], columns, self.row_hashes[index]
        )

    def in_stacks(self) -> Iterator[Lanes]:
        """Iterate over the lanes in order, in stacks sized to fit in the CPU cache."""
        size = math.ceil(len(self) / math.ceil(self.valid.size / _ROWS_PER_STACK))
        return (
            self.only(slice(start, start + size)) for start in range(0, len(self), size)
        )


def map_blocks(
    blocks: DataFrame,
    kernel: Callable[[Lanes], Arrays],
    result_schema: Schema,
    keep_cols: Sequence[str] = ("*",),
    rows_per_stack: int = _ROWS_PER_STACK,
) -> DataFrame:
    """Apply `kernel` and return one row per lane: `keep_cols` (without `rows`) and the results."""
    per_lane = _explode_lanes(blocks).drop("rows", *result_schema).select(*keep_cols)
    keep_cols = per_lane.columns

    def apply_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lane_batch, _, lanes in _iter_stacks(batch, rows_per_stack):
                yield _append_arrays(
                    lane_batch.select(keep_cols), kernel(lanes), result_schema
                )

    return blocks.mapInArrow(apply_kernel, _output_schema(per_lane, result_schema))


def map_rows(
    blocks: DataFrame,
    kernel: Callable[[Lanes], Arrays],
    result_schema: Schema,
    keep_cols: Sequence[str],
) -> DataFrame:
    """Explode each lane's `rows` and append the kernel's results, shaped lanes x positions."""
    keep_cols = list(keep_cols)

    def apply_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lane_batch, row_idx, lanes in _iter_stacks(batch):
                parents = lane_batch.select(keep_cols).take(lanes.valid.nonzero()[0])
                exploded = _append_struct_fields(
                    parents, batch["rows"].values.take(row_idx[lanes.valid])
                )
                per_row = {
                    name: array[lanes.valid] for name, array in kernel(lanes).items()
                }
                yield _append_arrays(exploded, per_row, result_schema)

    exploded = _explode_lanes(blocks).selectExpr(*keep_cols, "inline(rows)")
    return blocks.mapInArrow(apply_kernel, _output_schema(exploded, result_schema))


def map_models(
    summaries: DataFrame, kernel: Callable[[Arrays], Arrays], result_schema: Schema
) -> DataFrame:
    """Apply `kernel` to each model's block summaries, sorted by block, and append the results."""
    keep_cols = [name for name in summaries.columns if name not in result_schema]

    def apply_kernel(blocks: pa.Table) -> pa.Table:
        (batch,) = blocks.sort_by("block").combine_chunks().to_batches()
        return pa.table(
            _append_arrays(
                batch.select(keep_cols), kernel(_batch_to_arrays(batch)), result_schema
            )
        )

    schema = _output_schema(summaries.select(*keep_cols), result_schema)
    return summaries.groupBy(*MODEL_KEY).applyInArrow(apply_kernel, schema)


def update_models(
    models: DataFrame,
    summaries: DataFrame,
    kernel: Callable[[Arrays, Arrays], Arrays],
    result_schema: Schema,
) -> DataFrame:
    """Cogroup each model with its sorted block summaries and update it with `kernel`."""
    keep_cols = [name for name in models.columns if name not in result_schema]

    def apply_kernel(model: pa.Table, blocks: pa.Table) -> pa.Table:
        (row,), (batch,) = (
            model.to_batches(),
            blocks.sort_by("block").combine_chunks().to_batches(),
        )
        updated = kernel(_batch_to_arrays(row), _batch_to_arrays(batch))
        return pa.table(_append_arrays(row.select(keep_cols), updated, result_schema))

    groups = models.groupBy(*MODEL_KEY).cogroup(summaries.groupBy(*MODEL_KEY))
    return groups.applyInArrow(
        apply_kernel, _output_schema(models.select(*keep_cols), result_schema)
    )


def _explode_lanes(blocks: DataFrame) -> DataFrame:
    return blocks.selectExpr("*", "inline(models)").drop("models")


def _output_schema(df: DataFrame, result_schema: Schema) -> StructType:
    return StructType(
        [*df.schema.toNullable(), *StructType.fromDDL(to_ddl(result_schema))]
    )


def _iter_stacks(
    batch: pa.RecordBatch, rows_per_stack: int = _ROWS_PER_STACK
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, Lanes]]:
    """Yield each stack's per-lane records, its indices into the flattened `rows`, and its lanes."""
    block_idx = batch["models"].value_parent_indices().to_numpy()
    blocks = batch.drop_columns(["rows", "models"]).take(block_idx)
    per_lane = _append_struct_fields(blocks, batch["models"].flatten())
    offsets = batch["rows"].offsets.to_numpy()
    starts = offsets[block_idx]
    lengths = np.diff(offsets)[block_idx]
    times, *features = batch["rows"].values.flatten()
    hashes = _hash_times(times)
    features = [feature.to_numpy(zero_copy_only=False) for feature in features]
    padded = _padded_lengths(lengths)
    for length in np.unique(padded):
        bucket = np.flatnonzero(padded == length)
        n_stacks = min(len(bucket), math.ceil(len(bucket) * length / rows_per_stack))
        for lane_idx in np.array_split(bucket, n_stacks):
            positions = np.arange(length)
            last_pos = lengths[lane_idx, None] - 1
            row_idx = starts[lane_idx, None] + np.minimum(positions, last_pos)
            lane_batch = per_lane.take(lane_idx)
            columns = _batch_to_arrays(lane_batch)
            values = np.stack([feature[row_idx] for feature in features], axis=1)
            values = (values - columns["centers"][..., None]) / columns["scales"][
                ..., None
            ]
            values = values.clip(-MAX_ABS_VALUE, MAX_ABS_VALUE)
            yield lane_batch, row_idx, Lanes(
                values, positions <= last_pos, columns, hashes[row_idx]
            )


def _hash_times(times: pa.Array) -> np.ndarray:
    """Hash each time value, which may be a (panel, time) struct."""
    hashes = np.zeros(len(times), np.uint64)
    for field in times.flatten() if pa.types.is_struct(times.type) else [times]:
        hashes = splitmix64_mix(
            hashes
            + field.to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)
        )
    return hashes


def _padded_lengths(lengths: np.ndarray) -> np.ndarray:
    """Round up to an even number that is a power of two or three quarters of one."""
    power = 2 ** np.ceil(np.log2(np.maximum(lengths, 8))).astype(np.int64)
    return np.where(lengths <= power * 3 // 4, power * 3 // 4, power)


def _append_struct_fields(
    batch: pa.RecordBatch, structs: pa.StructArray
) -> pa.RecordBatch:
    for field, column in zip(structs.type, structs.flatten()):
        batch = batch.append_column(field.name, column)
    return batch


def _batch_to_arrays(batch: pa.RecordBatch) -> Arrays:
    return {name: _to_numpy(batch[name]) for name in batch.schema.names}


def _to_numpy(column: pa.Array) -> np.ndarray:
    """Convert a column of numbers, or of identically shaped nested lists, to a NumPy array."""
    shape = [len(column)]
    while pa.types.is_list(column.type):
        inner = column.flatten()
        shape.append(len(inner) // len(column))
        column = inner
    return column.to_numpy(zero_copy_only=False).reshape(shape)


def _to_arrow(array: np.ndarray) -> pa.Array:
    column = pa.array(array.ravel())
    for width in array.shape[:0:-1]:
        offsets = np.arange(0, len(column) + 1, width, dtype=np.int32)
        column = pa.ListArray.from_arrays(offsets, column)
    return column


def _append_arrays(
    batch: pa.RecordBatch, arrays: Arrays, schema: Schema
) -> pa.RecordBatch:
    for name in schema:
        batch = batch.append_column(name, _to_arrow(arrays[name]))
    return batch
