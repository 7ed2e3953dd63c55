"""Shared entry point to the input tables and lake used by every job."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tidemark.errors import InputError
from tidemark.models import gmm, hmm
from tidemark.operators.compaction import deduplicate_skewed_series
from tidemark.operators.history import (
    FRED_KEY,
    SDMX_KEY,
    fred_history,
    keep_latest_per_key,
    sdmx_history,
)
from tidemark.operators.liquidity import BALANCE_SERIES, net_liquidity
from tidemark.sources import fred
from tidemark.sources.catalog import validate_sdmx_catalog
from tidemark.sources.ingest_log import ADOPTED
from tidemark.sources.inputs import InputReader
from tidemark.sources.lake import Lake
from tidemark.sources.loading import add_placeholder_response_id
from tidemark.sources.schemas import FRED_ARRIVALS, GMM_MODELS, HMM_MODELS


class Workspace:
    """Reads each table from the lake if an earlier job wrote it, falling back to the inputs.

    Models are read from the inputs unless `fits` names a table in the lake's `models` directory.
    """

    def __init__(
        self,
        spark: SparkSession,
        input_dir: str,
        lake_root: str | None = None,
        fits: str | None = None,
    ):
        self.spark = spark
        self.inputs = InputReader(spark, input_dir)
        self.lake = Lake(spark, lake_root)
        self._fits = fits

    def require_fred_catalog(self) -> DataFrame:
        """Return the FRED catalog, which every load requires. Raise `InputError` if it is empty."""
        catalog = self.inputs.read("fred_catalog")
        if catalog.isEmpty():
            raise InputError("the FRED catalog lists no series")
        return catalog

    def judged_sdmx_catalog(self) -> DataFrame:
        """Return the validated SDMX catalog, with each entry flagged as accepted or rejected."""
        read = self.inputs.read
        return validate_sdmx_catalog(read("sdmx_catalog"), read("fred_catalog"))

    def report_rejected_entries(self) -> None:
        """Report the rejected SDMX entries and their rejection reasons."""
        rejected_df = self.judged_sdmx_catalog().filter("not accepted").drop("accepted")
        self.lake.report("rejected_sdmx_entries", rejected_df, logging.WARNING)

    def observations(self) -> DataFrame:
        """Return FRED observations. For duplicate dates, the highest `obs_id` takes precedence."""
        if self.lake.fred_bronze.exists():
            return self.lake.fred_bronze.versions().withColumnRenamed(
                "response_id", "obs_id"
            )
        return self.inputs.read("fred_observations", list(FRED_ARRIVALS))

    def history(self) -> DataFrame:
        """Return FRED observations deduplicated by panel, series and date."""
        if self.lake.fred_bronze.exists():
            return self.lake.fred_bronze.read().select(*FRED_KEY, "obs_value")
        return fred_history(self.observations())

    def sdmx_history(self) -> DataFrame:
        """Return SDMX observations deduplicated by entry, series and date."""
        if self.lake.sdmx_bronze.exists():
            return self.lake.sdmx_bronze.read().select(*SDMX_KEY, "obs_value")
        return sdmx_history(self.inputs.read("sdmx_observations"))

    def adopt_fred_history(self) -> None:
        """Bootstrap the FRED bronze table from the input history unless it already exists."""
        if self.inputs.has("fred_observations") and not self.lake.fred_bronze.exists():
            observations_df, n_rows = deduplicate_skewed_series(self.observations())
            self.lake.fred_bronze.overwrite(
                observations_df,
                n_rows,
                lambda df: add_placeholder_response_id(fred_history(df)),
            )

    def adopt_sdmx_history(self) -> None:
        """Bootstrap the SDMX bronze table from the input history unless it already exists."""
        if self.inputs.has("sdmx_observations") and not self.lake.sdmx_bronze.exists():
            n_rows = self.inputs.read("sdmx_observations").count()
            self.lake.sdmx_bronze.overwrite(
                add_placeholder_response_id(self.sdmx_history()), n_rows
            )

    def adopt_log(self) -> None:
        """Import the input ingest log into the lake. This is idempotent."""
        if self.inputs.has("ingest_log"):
            self.lake.ingest_log.append(self.inputs.read("ingest_log"), ADOPTED)

    def units(self, series_ids: Sequence[str] = ()) -> DataFrame:
        """Return the latest units across the lake and inputs for `series_ids` (default: all)."""
        series_filter = col("series_id").isin(*series_ids) if series_ids else lit(True)
        units_table = self.lake.series_units
        if units_table.exists() and not self.inputs.has("fred_metadata"):
            return units_table.read().filter(series_filter)
        units = fred.decode_units(
            self.inputs.read("fred_metadata").filter(series_filter)
        )
        if units_table.exists():
            combined_df = units.unionByName(
                units_table.versions().filter(series_filter)
            )
            return keep_latest_per_key(combined_df, fred.SERIES_KEY, "response_id")
        return units

    def balance_units(self) -> DataFrame:
        """Return the units of the three series that make up net liquidity."""
        return self.units(list(BALANCE_SERIES.values()))

    def report_unrecognized(self, units: DataFrame) -> None:
        """Report the series left unconverted because their units are unrecognized."""
        self.lake.report(
            "unrecognized_units", units.filter("unrecognized"), logging.WARNING
        )

    def net_liquidity(self) -> DataFrame:
        """Compute net liquidity in millions from the current observations."""
        return net_liquidity(self.observations(), self.balance_units())

    def gmm_models(self) -> DataFrame:
        """Return the valid Gaussian mixture models."""
        if self._fits:
            return self.lake.table(f"models/{self._fits}", GMM_MODELS).read()
        return gmm.filter_valid_models(self.inputs.read("gmm_models"))

    def hmm_models(self) -> DataFrame:
        """Return the valid, smoothed HMMs. For trained models, keep only the best fit per panel."""
        if not self._fits:
            return hmm.smooth_transitions(
                hmm.usable_models(self.inputs.read("hmm_models"))
            )
        fits = self.lake.table(
            f"models/{self._fits}", HMM_MODELS | {"is_best": "boolean"}
        ).read()
        return hmm.usable_models(fits.filter("is_best").drop("is_best"))

    def model_features(self, features: Sequence[str]) -> tuple[DataFrame, str]:
        """Return the feature rows for regime detection and the name of their time column."""
        if not self.lake.features.is_absent():
            return self.lake.features.read(), "obs_date"
        columns = ["panel_id", "observed_at", *features]
        return self.inputs.read("regime_features", columns), "observed_at"
