"""Read named Parquet tables from the input directory and validate their schemas."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tidemark.errors import InputError
from tidemark.sources import schemas
from tidemark.sources.files import Folder

INPUT_SCHEMAS = {
    "fred_catalog": schemas.FRED_CATALOG,
    "fred_responses": schemas.FRED_RESPONSES,
    "fred_metadata": schemas.FRED_METADATA,
    "fred_observations": schemas.FRED_OBSERVATIONS,
    "sdmx_catalog": schemas.SDMX_CATALOG,
    "sdmx_responses": schemas.SDMX_RESPONSES,
    "sdmx_observations": schemas.SDMX_OBSERVATIONS,
    "ingest_log": schemas.INGEST_LOG,
    "intraday_quotes": schemas.INTRADAY_QUOTES,
    "regime_features": schemas.REGIME_FEATURES,
    "hmm_models": schemas.HMM_MODELS,
    "gmm_models": schemas.GMM_MODELS,
}

# Optional catalog columns, filled with null when missing.
OPTIONAL_COLUMNS = {
    "start_date",
    "end_date",
    "dataset_name",
    "start_period",
    "end_period",
}


class InputReader:
    """Reads `<input_dir>/<name>.parquet`, which may be a single file or a directory.

    The two catalogs are maintained manually, so they may also be `<name>.csv` with a header.
    """

    def __init__(self, spark: SparkSession, input_dir: str):
        self.spark = spark
        self._folder = Folder(spark, input_dir)
        self._opened: dict[str, DataFrame] = {}

    def has(self, name: str) -> bool:
        """Return whether the input table exists."""
        return self._path(name) is not None

    def read(self, name: str, columns: Sequence[str] | None = None) -> DataFrame:
        """Read the declared columns, or only `columns`. Raise if a required column is missing."""
        if name not in self._opened:
            self._opened[name] = self._open(name)
        df = self._opened[name]
        declared_schema = INPUT_SCHEMAS[name]
        schema = {
            column: declared_schema[column] for column in columns or declared_schema
        }
        schemas.require_columns(
            df.columns, schema.keys() - OPTIONAL_COLUMNS, self._folder / name
        )
        return schemas.conform_to_schema(df, schema)

    def _path(self, name: str) -> str | None:
        formats = ("parquet", "csv") if name.endswith("_catalog") else ("parquet",)
        files = (f"{name}.{suffix}" for suffix in formats)
        return next(
            (self._folder / file for file in files if self._folder.has(file)), None
        )

    def _open(self, name: str) -> DataFrame:
        path = self._path(name)
        if path is None:
            raise InputError(
                f"the input table {self._folder / name}.parquet does not exist"
            )
        reader = self.spark.read
        return (
            reader.csv(path, header=True)
            if path.endswith(".csv")
            else reader.parquet(path)
        )
