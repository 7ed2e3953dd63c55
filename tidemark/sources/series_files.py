"""Read per-series Parquet files written by pandas, with a nanosecond `date` and a `value` column."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_from_unix_date,
    expr,
    isnotnull,
    lit,
)

from tidemark.errors import InputError
from tidemark.operators.history import FRED_KEY, keep_latest_per_key, filter_valid_rows
from tidemark.sources.files import Folder

_NANOS_PER_DAY = 86_400 * 10**9
_LISTING_OPTIONS = {"recursiveFileLookup": "true", "pathGlobFilter": "*.parquet"}
_FILE_SCHEMA = "panel_id bigint, series_id string, date bigint, value double"


def _find_schema_error(path: str, content: pa.BinaryScalar) -> str | None:
    """Validate the schema in the Parquet footer. Return an error message, or None if valid."""
    schema = pq.read_schema(pa.BufferReader(content.as_buffer()))
    missing = [
        name for name in ("series_id", "date", "value") if name not in schema.names
    ]
    if missing:
        return f"{path} lacks the columns {', '.join(missing)}"
    if getattr(schema.field("date").type, "unit", None) != "ns":
        return f"{path} does not keep date as a nanosecond timestamp"
    return None


def _find_schema_errors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        errors = filter(
            None, map(_find_schema_error, batch["path"].to_pylist(), batch["content"])
        )
        yield pa.record_batch({"problem": pa.array(list(errors), pa.string())})


def read_series_files(
    spark: SparkSession, folder: str, default_panel_id: int = 1
) -> DataFrame:
    """Read all Parquet files under `folder`, returning one row per panel, series and UTC day.

    File footers are first validated on the executors, since a scan reads missing columns as null.
    A missing `panel_id` defaults to `default_panel_id`. Deduplication keeps each day's last row.
    """
    if not Folder(spark, folder).has():
        raise InputError(f"the folder {folder} does not exist")
    binary_files_df = (
        spark.read.format("binaryFile").options(**_LISTING_OPTIONS).load(folder)
    )
    errors_df = binary_files_df.select("path", "content").mapInArrow(
        _find_schema_errors, "problem string"
    )
    error_count, sample_error = errors_df.agg(count("*"), F.min("problem")).first()
    if error_count:
        raise InputError(f"{error_count} files cannot be imported: {sample_error}")

    epoch_day = expr(f"date div {_NANOS_PER_DAY} - int(date % {_NANOS_PER_DAY} < 0)")
    raw_df = spark.read.schema(_FILE_SCHEMA).options(**_LISTING_OPTIONS).parquet(folder)
    observations_df = raw_df.where(isnotnull("series_id")).select(
        coalesce("panel_id", lit(default_panel_id)).alias("panel_id"),
        "series_id",
        date_from_unix_date(epoch_day.cast("int")).alias("obs_date"),
        col("value").alias("obs_value"),
        "_metadata.row_index",
    )
    return keep_latest_per_key(
        filter_valid_rows(observations_df), FRED_KEY, "row_index"
    ).drop("row_index")
