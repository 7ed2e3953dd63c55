"""Pack each panel's time-ordered feature rows into blocks that fit in a task."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    expr,
    flatten,
    inline,
    lit,
    sort_array,
    struct,
)

from tidemark.models.scaling import complete_cases
from tidemark.operators.slices import (
    SLICE_COLUMN,
    SLICE_COUNT_COLUMN,
    Slices,
    get_target_slice_rows,
)
from tidemark.session import materialize, get_shuffle_partitions

BLOCK_KEY = ["panel_id", "block"]

_POOLED_PANEL = 0
_MODELS_PER_BUNDLE = 32
_ROWS_PER_FITTING_TASK = 1_000_000
_FITTING_TASKS_PER_PARTITION = 8


def _collect_sorted_rows(
    df: DataFrame, group_cols: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    sorted_rows = sort_array(collect_list(struct(*columns)))
    # Map-side aggregation cannot shrink a collect_list, so shuffle the raw rows first.
    return (
        df.repartition(*group_cols).groupBy(*group_cols).agg(sorted_rows.alias("rows"))
    )


def _as_single_block(panels: DataFrame) -> DataFrame:
    return panels.selectExpr("panel_id", "0 as block", "1 as n_blocks", "rows")


@dataclass(frozen=True)
class Sequences:
    """A DataFrame of blocks and its metadata.

    `blocks` has `panel_id`, a zero-based `block`, the panel's `n_blocks`, and `rows`, an array of
    time and feature structs. A short panel is a single block. A longer one is *split* into blocks
    of about `block_rows` rows and listed in `split_panels`. Cached blocks have a fixed number of
    `partitions`.
    """

    blocks: DataFrame
    time: str
    features: tuple[str, ...]
    total_rows: int
    block_rows: int
    most_blocks: int = 1
    split_panels: DataFrame | None = None
    partitions: int | None = None

    @classmethod
    def of(
        cls, df: DataFrame, time_col: str, features: Sequence[str], min_rows: int = 1
    ) -> Sequences:
        """Pack complete cases into blocks, for panels that have at least `min_rows` of them."""
        complete = complete_cases(df, time_col, features)
        columns = [time_col, *features]
        slices = Slices.of(complete, ["panel_id"], time_col)
        renames = {SLICE_COLUMN: "block", SLICE_COUNT_COLUMN: "n_blocks"}
        if slices.cuts is None:
            blocks = _as_single_block(
                _collect_sorted_rows(complete, ["panel_id"], columns)
            )
            split_panels = None
        else:
            with_block_ids = slices.assign(complete).withColumnsRenamed(renames)
            blocks = _collect_sorted_rows(
                with_block_ids, [*BLOCK_KEY, "n_blocks"], columns
            )
            split_panels = slices.cuts.select(
                "panel_id", SLICE_COUNT_COLUMN
            ).withColumnsRenamed(renames)
        return cls(
            blocks.filter(f"n_blocks > 1 or size(rows) >= {min_rows}"),
            time_col,
            tuple(features),
            slices.total_rows,
            slices.length,
            slices.most_slices,
            split_panels,
        )

    @classmethod
    def pooled(
        cls, df: DataFrame, time_col: str, features: Sequence[str], min_rows: int = 1
    ) -> Sequences:
        """Pool all complete cases into one split panel, assigning blocks by hash, not time order.

        Each row's original panel and time are kept in the `origin` struct.
        """
        spark = df.sparkSession
        complete = complete_cases(df, time_col, features)
        total_rows = complete.count()
        target_block_rows = max(get_target_slice_rows(spark), math.isqrt(total_rows))
        n_blocks = max(2, total_rows // target_block_rows)
        with_block_ids = complete.filter(lit(total_rows >= min_rows)).selectExpr(
            f"struct(panel_id, {time_col}) as origin",
            *features,
            f"int(pmod(xxhash64(panel_id, {time_col}), {n_blocks})) as block",
        )
        blocks = _collect_sorted_rows(
            with_block_ids, ["block"], ["origin", *features]
        ).selectExpr(
            f"{_POOLED_PANEL}L as panel_id", "block", f"{n_blocks} as n_blocks", "rows"
        )
        split_panels = spark.sql(
            f"select {_POOLED_PANEL}L as panel_id, {n_blocks} as n_blocks"
        )
        block_rows = total_rows // n_blocks
        return cls(
            blocks,
            "origin",
            tuple(features),
            total_rows,
            block_rows,
            n_blocks,
            split_panels,
        )

    def stored(self) -> Sequences:
        """Return a copy with the blocks materialized, so repeated passes do not recompute them."""
        return replace(self, blocks=materialize(self.blocks, "sequences"))

    @contextmanager
    def cached(self) -> Iterator[Sequences]:
        """Cache the blocks, partitioned by block key so that iterations never shuffle them.

        Spark shares one cache entry between identical plans, so only the outermost use unpersists.
        """
        n_partitions = self.fitting_tasks(1)
        blocks = self.blocks.repartition(n_partitions, *BLOCK_KEY)
        owns_cache = not blocks.storageLevel.useMemory
        if owns_cache:
            blocks.persist()
        try:
            yield replace(self, blocks=blocks, partitions=n_partitions)
        finally:
            if owns_cache:
                blocks.unpersist()

    def rows(self) -> DataFrame:
        """Explode the blocks back into individual rows."""
        return self.blocks.select("panel_id", inline("rows"))

    def pair(self, models: DataFrame) -> DataFrame:
        """Join each block to its panel's `models`, giving one or more rows per block.

        A split panel's models are replicated per block, so the join has no hot key.
        """
        if self.split_panels is None:
            model = struct(*models.drop("panel_id").columns)
            model_arrays = models.select("panel_id", array(model).alias("models"))
            return self.blocks.join(model_arrays, "panel_id")
        replicated = models.join(self.split_panels, "panel_id", "left").selectExpr(
            *models.columns, "explode(sequence(0, ifnull(n_blocks, 1) - 1)) as block"
        )
        return self.attach(replicated)

    def attach(self, block_models: DataFrame) -> DataFrame:
        """Join `block_models` to the blocks on the block key, as a `models` array.

        Models are grouped into bounded-size bundles because sending a block's rows to Python
        costs as much as the computation on them.
        """
        model = struct(*block_models.drop(*BLOCK_KEY, "n_blocks").columns)
        repartition_args = (
            [self.partitions, *BLOCK_KEY] if self.partitions else BLOCK_KEY
        )
        bundles = (
            block_models.repartition(*repartition_args)
            .groupBy(*BLOCK_KEY, expr(f"model_id div {_MODELS_PER_BUNDLE}"))
            .agg(collect_list(model).alias("models"))
            .select(*BLOCK_KEY, "models")
        )
        return self.blocks.join(bundles.hint("shuffle_hash"), BLOCK_KEY)

    def up_to(self, n_blocks: int) -> Sequences:
        """Return the panels with at most `n_blocks` blocks, each merged into a single block."""
        if self.most_blocks == 1:
            return self
        blocks = self.blocks.filter(col("n_blocks") <= n_blocks)
        return self._whole(blocks if n_blocks == 1 else self._joined(blocks))

    def longer_than(self, n_blocks: int) -> Sequences | None:
        """Return the panels with more than `n_blocks` blocks, or None if there are none."""
        if self.most_blocks <= n_blocks:
            return None
        return replace(self, blocks=self.blocks.filter(col("n_blocks") > n_blocks))

    def fitting_tasks(self, models_per_panel: int) -> int:
        """Return the task count for iterative fits, whose cost scales with rows, not bytes."""
        spark = self.blocks.sparkSession
        target_tasks = self.total_rows * models_per_panel // _ROWS_PER_FITTING_TASK
        max_tasks = _FITTING_TASKS_PER_PARTITION * get_shuffle_partitions(spark)
        return max(spark.sparkContext.defaultParallelism, min(target_tasks, max_tasks))

    def _whole(self, blocks: DataFrame) -> Sequences:
        return replace(self, blocks=blocks, most_blocks=1, split_panels=None)

    @staticmethod
    def _joined(blocks: DataFrame) -> DataFrame:
        panels = _collect_sorted_rows(blocks, ["panel_id"], ["block", "rows"])
        return _as_single_block(panels.withColumn("rows", flatten("rows.rows")))
