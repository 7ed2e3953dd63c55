"""Shared helpers that build and publish regime tables for newly trained and stored models."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tidemark.models import regimes
from tidemark.models.regimes import spread
from tidemark.session import materialize, materialize_with_metrics
from tidemark.sources.csv_files import export_csv
from tidemark.sources.lake import Lake
from tidemark.sources.schemas import HMM_FEATURES


@dataclass(frozen=True)
class RegimeLabelling:
    """A model's `decoded` rows and the `rankings` that map their states to regime labels."""

    decoded: DataFrame
    rankings: DataFrame
    n_panels: int

    @classmethod
    def of(cls, decoded: DataFrame) -> RegimeLabelling:
        """Build the labelling by ranking the states in `decoded`.

        Regime labels depend on all of a panel's rows, so the rows are materialized and read twice.
        """
        decoded = materialize(decoded.drop("probs_so_far"), "decoded")
        rankings = regimes.rank_states(decoded)
        materialized_rankings, (n_panels,) = materialize_with_metrics(
            rankings, "rankings", F.count("*")
        )
        return cls(decoded, materialized_rankings, n_panels)

    @property
    def rows(self) -> DataFrame:
        """The decoded rows with their regime labels."""
        return regimes.relabel_states(self.decoded, self.rankings, self.n_panels)


def hmm_regime_rows(labelling: RegimeLabelling, time_column: str) -> DataFrame:
    """Select the output columns of the hidden Markov model (HMM) regime table."""
    probabilities = regimes.regime_probability_columns("probs", "p_regime_")
    return labelling.rows.select(
        "panel_id", time_column, "regime", *probabilities, *HMM_FEATURES
    )


def hmm_state_parameters(n_states: int = regimes.STATES) -> list[Column]:
    """Return one scalar column per HMM parameter for the state in the `raw_state` column."""
    return [
        expr("start_probs[raw_state] as start_prob"),
        *(
            expr(f"get(transitions[raw_state], {to_state}) as to_{to_state}")
            for to_state in range(n_states)
        ),
        *spread("means[raw_state]", "mean_", len(HMM_FEATURES)),
        *spread("variances[raw_state]", "variance_", len(HMM_FEATURES)),
    ]


def replicate_models(
    models: DataFrame, index_column: str, count: int | str = regimes.STATES
) -> DataFrame:
    """Explode each model into `count` rows with a zero-based index in `index_column`.

    `count` is either an integer or a column name.
    """
    return models.selectExpr(
        "*", f"explode(sequence(0, {count} - 1)) as {index_column}"
    )


def publish_regimes(
    lake: Lake, model_type: str, regime_rows: DataFrame, time_column: str
) -> DataFrame:
    """Overwrite the regime table and CSV export for `model_type`, and return the saved rows."""
    saved_rows = lake.save(f"models/regimes_{model_type}", regime_rows)
    path = lake.root / f"models/regimes_{model_type}_csv"
    export_csv(saved_rows, path, ["panel_id"], time_column, from_files=True)
    return saved_rows


def publish_transitions(
    lake: Lake, models: DataFrame, rankings: DataFrame
) -> DataFrame:
    """Overwrite the labelled transition matrices and CSV export, and return the saved rows."""
    saved_rows = lake.save(
        "models/hmm_transitions", regimes.transition_matrix(models, rankings)
    )
    path = lake.root / "models/hmm_transitions_csv"
    export_csv(saved_rows, path, ["panel_id"], regimes.transition_row_order())
    return saved_rows
