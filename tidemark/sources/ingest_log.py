"""The ingest log: one row per dataset and load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, max_by

from tidemark.functions.dates import parse_utc_timestamp, run_timestamp, to_utc_ntz
from tidemark.sources.files import SUCCESS_MARKER, Folder
from tidemark.sources.schemas import INGEST_LOG, to_ddl, create_empty_df
from tidemark.sources.tables import write_parquet

# Batch name for rows imported from a legacy log.
ADOPTED = "adopted"

# Unnamed SDMX entries can share a dataset name, so loads also log `entry_key`. An entry's `status`
# is 'loaded', 'failed', or 'held' if another entry in the same panel failed.
_SCHEMA = INGEST_LOG | {"entry_key": "string", "status": "string"}


class IngestLog:
    """An append-only table partitioned by batch, with one schema shared by all writers."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._folder = Folder(spark, path)

    def append(self, df: DataFrame, batch: str) -> None:
        """Append `df`, matching columns by name, unless this batch is already committed.

        `ts_utc` may be a timestamp or an ISO 8601 string. If absent, it defaults to the current time.
        """
        if self._folder.has(f"batch={batch}/{SUCCESS_MARKER}"):
            return
        ts_dtype = dict(df.dtypes).get("ts_utc")
        if ts_dtype is None:
            df = df.withColumn("ts_utc", run_timestamp())
        elif ts_dtype == "string":
            df = df.withColumn("ts_utc", parse_utc_timestamp(col("ts_utc")))
        elif ts_dtype == "timestamp":
            df = df.withColumn("ts_utc", to_utc_ntz(col("ts_utc")))
        write_parquet(df, self._folder / f"batch={batch}", _SCHEMA)

    def read(self, batch: str | None = None) -> DataFrame:
        """Read one batch, or all committed batches, including the `batch` partition column."""
        schema = _SCHEMA | {"batch": "string"}
        partitions = [f"batch={batch}"] if batch else self._folder.finished_subfolders()
        paths = [self._folder / partition for partition in partitions]
        if not paths:
            return create_empty_df(self._spark, schema)
        reader = self._spark.read.schema(to_ddl(schema)).option(
            "basePath", self._folder.path
        )
        return reader.parquet(*paths)

    def latest_batch(self) -> str | None:
        """Return the latest batch name, ignoring the imported log, or None if there is none."""
        loads_df = self.read().filter(col("batch") != ADOPTED)
        return loads_df.agg(max_by("batch", "ts_utc")).first()[0]
