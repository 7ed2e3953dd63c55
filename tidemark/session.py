"""Spark session setup, shared scratch space and concurrent job submission."""

from __future__ import annotations

import math
import tempfile
import uuid
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import cache
from pathlib import Path
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession

from tidemark.errors import InputError

T = TypeVar("T")

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A job runs hundreds of small, similar query plans. These settings let them share the codegen
    # cache and avoid building verbose plan descriptions for the disabled Spark UI.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
}

# Approximate number of narrow rows that one task can sort or aggregate in memory.
ROWS_PER_TASK = 2**20

# Scratch data is mostly numeric, and a single row can hold thousands of values.
_SCRATCH_WRITE_OPTIONS = {
    "parquet.enable.dictionary": "false",
    "parquet.page.size.row.check.min": "1",
}


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. Jobs also run in any other session."""
    builder = SparkSession.builder.appName("tidemark")
    if master:
        builder = builder.master(master)
    return builder.config(map={**SESSION_DEFAULTS, **(conf or {})}).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_repartition_args(
    spark: SparkSession, n_rows: int, columns: Sequence[str]
) -> list[int | str]:
    """Return arguments to repartition by `columns`, scaling the partition count with `n_rows`.

    If all rows fit in one task, the partition count is left to Spark.
    """
    n_tasks = math.ceil(n_rows / ROWS_PER_TASK)
    count_arg = (
        [max(n_tasks, spark.sparkContext.defaultParallelism)] if n_tasks > 1 else []
    )
    return [*count_arg, *columns]


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Name a new folder under `spark.checkpoint.dir`, which every executor can reach.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    base_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not base_dir:
        if not sc.master.startswith("local"):
            raise InputError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        base_dir = _get_local_scratch_dir()
    return (
        f"{base_dir.rstrip('/')}/tidemark-{sc.applicationId}/{label}-{uuid.uuid4().hex}"
    )


@cache
def _get_local_scratch_dir() -> str:
    return Path(tempfile.mkdtemp(prefix="tidemark-")).as_uri()


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write `rows` to shared scratch space and read them back.

    The result has truncated lineage, survives executor loss and gives Spark size statistics.
    """
    return _write_and_reload(rows, new_scratch_path(rows.sparkSession, label))


def materialize_with_metrics(
    rows: DataFrame, label: str, *aggregates: Column
) -> tuple[DataFrame, list[Any]]:
    """Like `materialize`, but also return aggregate metrics collected in the same pass."""
    return write_with_metrics(
        rows, new_scratch_path(rows.sparkSession, label), *aggregates
    )


def write_with_metrics(
    rows: DataFrame, path: str, *aggregates: Column
) -> tuple[DataFrame, list[Any]]:
    """Like `materialize_with_metrics`, but overwrite a scratch path reused across iterations."""
    observation = Observation()
    names = [f"value_{i}" for i in range(len(aggregates))]
    metric_exprs = (aggregate.alias(name) for aggregate, name in zip(aggregates, names))
    materialized_df = _write_and_reload(rows.observe(observation, *metric_exprs), path)
    return materialized_df, [observation.get[name] for name in names]


def _write_and_reload(rows: DataFrame, path: str) -> DataFrame:
    rows.write.options(**_SCRATCH_WRITE_OPTIONS).parquet(path, "overwrite")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def run_concurrently(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently, wait for all, and raise the first failure."""
    with ThreadPoolExecutor(max_workers=len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
