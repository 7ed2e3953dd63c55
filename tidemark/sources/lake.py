"""Table definitions and directory layout of the output data lake."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from tidemark.operators.history import FRED_KEY, SDMX_KEY
from tidemark.session import new_scratch_path
from tidemark.sources import schemas
from tidemark.sources.csv_files import export_csv
from tidemark.sources.files import Folder
from tidemark.sources.ingest_log import IngestLog
from tidemark.sources.tables import CHANGE_NO, KeyedTable, Table

logger = logging.getLogger(__name__)

_PANEL_DATE_KEY = ("panel_id", "obs_date")
_PANEL_SERIES_KEY = ("panel_id", "series_id")


class Lake:
    """The bronze, silver, feature and model tables under one root directory.

    If `root` is omitted, the lake uses a new directory in the session's shared scratch space.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = Folder(spark, root or new_scratch_path(spark, "lake"))

    def table(self, name: str, schema: schemas.Schema) -> Table:
        """Return the table at `name`, relative to the lake root."""
        return Table(self.spark, self.root / name, schema)

    def _keyed(
        self, name: str, schema: schemas.Schema, key: Sequence[str], **options
    ) -> KeyedTable:
        return KeyedTable(self.spark, self.root / name, schema, key, **options)

    @cached_property
    def fred_bronze(self) -> KeyedTable:
        """FRED observations, clustered by series. The latest streamed response takes precedence."""
        options = {
            "precedence": "response_id",
            "order": ("series_id", *_PANEL_DATE_KEY),
        }
        return self._keyed("bronze/fred", schemas.FRED_BRONZE, FRED_KEY, **options)

    @cached_property
    def sdmx_bronze(self) -> KeyedTable:
        """ECB, BIS and IMF observations, clustered by entry. Precedence is as in `fred_bronze`."""
        options = {"precedence": "response_id", "order": SDMX_KEY}
        return self._keyed("bronze/sdmx", schemas.SDMX_BRONZE, SDMX_KEY, **options)

    @cached_property
    def series_units(self) -> KeyedTable:
        """Each FRED series' units and the multiplier that converts them to millions."""
        return self._keyed(
            "bronze/series_units", schemas.SERIES_UNITS, _PANEL_SERIES_KEY
        )

    @cached_property
    def ingest_log(self) -> IngestLog:
        """Audit log of what each load fetched and stored."""
        return IngestLog(self.spark, self.root / "manifests/ingest_log")

    @cached_property
    def high_water_marks(self) -> KeyedTable:
        """Each series' first and last date, latest value and next request start date."""
        return self._keyed(
            "manifests/high_water_marks", schemas.HIGH_WATER_MARKS, _PANEL_SERIES_KEY
        )

    @cached_property
    def net_liquidity_raw(self) -> Table:
        """US net liquidity in unconverted units."""
        return self.table("silver/net_liquidity_raw", schemas.NET_LIQUIDITY_RAW)

    @cached_property
    def net_liquidity(self) -> KeyedTable:
        """US net liquidity in millions."""
        return self._keyed(
            "silver/net_liquidity", schemas.NET_LIQUIDITY, _PANEL_DATE_KEY
        )

    @cached_property
    def central_bank_assets(self) -> Table:
        """The assets of three central banks in millions of dollars."""
        return self.table("silver/central_bank_assets", schemas.CENTRAL_BANK_ASSETS)

    @cached_property
    def features(self) -> KeyedTable:
        """Both liquidity measures with their changes, z-scores and percentiles."""
        return self._keyed("features/liquidity", schemas.FEATURES, _PANEL_DATE_KEY)

    @cached_property
    def feature_sources(self) -> Table:
        """A digest of the observations and units used to build each panel's features."""
        return self.table("manifests/feature_sources", schemas.PANEL_DIGESTS)

    @cached_property
    def latest_quote_scores(self) -> KeyedTable:
        """Each intraday series' latest quote, its scores and the `window` used to compute them."""
        return self._keyed(
            "features/latest_quote_scores", schemas.QUOTE_SCORES, ["series_id"]
        )

    @cached_property
    def daily_gmm_regimes(self) -> Table:
        """Regimes from the Gaussian mixture model trained on `features`."""
        return self.table("models/regimes_gmm", schemas.DAILY_GMM_REGIMES)

    @cached_property
    def daily_hmm_regimes(self) -> Table:
        """Regimes from the hidden Markov model trained on `features`."""
        return self.table("models/regimes_hmm", schemas.DAILY_HMM_REGIMES)

    @cached_property
    def current_regimes(self) -> KeyedTable:
        """Each panel's regime probabilities as of its latest streamed row."""
        return self._keyed(
            "models/current_regimes", schemas.CURRENT_REGIMES, ["panel_id"]
        )

    @cached_property
    def streamed_balances(self) -> KeyedTable:
        """Observations processed by the net liquidity stream."""
        return self._bucketed(
            "streams/balances", schemas.FRED_ARRIVALS, FRED_KEY, "obs_id"
        )

    @cached_property
    def streamed_features(self) -> KeyedTable:
        """Feature rows processed by the regime stream."""
        return self._bucketed(
            "streams/features", schemas.HMM_ROWS, ["panel_id", "observed_at"]
        )

    def _bucketed(
        self,
        name: str,
        schema: schemas.Schema,
        key: Sequence[str],
        precedence: str = CHANGE_NO,
    ) -> KeyedTable:
        bucketed_schema, key = {**schema, schemas.BUCKET: "int"}, [schemas.BUCKET, *key]
        sort_columns = [*key, next(column for column in schema if column not in key)]
        return self._keyed(
            name, bucketed_schema, key, precedence=precedence, order=sort_columns
        )

    def keyed_tables(self) -> list[KeyedTable]:
        """Return the tables that support upserts."""
        return [
            self.fred_bronze,
            self.sdmx_bronze,
            self.series_units,
            self.high_water_marks,
            self.net_liquidity,
            self.features,
            self.latest_quote_scores,
            self.current_regimes,
            self.streamed_balances,
            self.streamed_features,
        ]

    def save(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite the table `name` with the data and schema of `df`, and read it back."""
        table = self.table(name, dict(df.dtypes))
        table.overwrite(df)
        return table.read()

    def stage(self, name: str, df: DataFrame) -> DataFrame:
        """Like `save`, but for staging tables whose existing data need not survive a failed write."""
        table = self.table(name, dict(df.dtypes))
        table.overwrite_directly(df)
        return table.read()

    def report(self, name: str, df: DataFrame, level: int = logging.INFO) -> None:
        """Write `df` to `reports/<name>` and, if it is not empty, log the row count and path."""
        path = self.root / f"reports/{name}"
        observation = Observation()
        df.observe(observation, count("*").alias("rows")).write.mode(
            "overwrite"
        ).parquet(path)
        if observation.get["rows"]:
            logger.log(
                level,
                "%s: %d rows in %s",
                name.replace("_", " "),
                observation.get["rows"],
                path,
            )


def export_copy(table: Table, only_if_present: bool = False) -> None:
    """Export a panel table as CSV to `<table.path>_csv`, sorted by date within each panel."""
    csv_dir = Folder(table.spark, f"{table.path}_csv")
    if not only_if_present or csv_dir.has():
        export_csv(
            table.read(), csv_dir.path, ["panel_id"], "obs_date", table.is_plain()
        )
