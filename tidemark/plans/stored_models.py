"""Jobs that apply stored models to features: scoring, model selection, labelling and refitting.

Models with malformed parameters are skipped, and panels without a valid model produce no rows.
Models are read from the input tables unless `fits` names a training output in the lake, such as
`hmm_fits`, `hmm_refits` or `gmm_fits`.
"""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from tidemark.models import gmm, hmm, regimes
from tidemark.models.em import MIN_ROWS
from tidemark.models.regimes import spread
from tidemark.models.sequences import Sequences
from tidemark.operators.slices import Slices, find_runs
from tidemark.operators.windows import get_latest_rows
from tidemark.plans.regime_tables import (
    RegimeLabelling,
    replicate_models,
    hmm_regime_rows,
    hmm_state_parameters,
    publish_regimes,
    publish_transitions,
)
from tidemark.plans.workspace import Workspace
from tidemark.session import run_concurrently, materialize
from tidemark.sources.schemas import GMM_FEATURES, HMM_FEATURES

# Relative tolerance within which the scores of stored candidate models count as tied.
SCORE_TOLERANCE = 1e-9


def _load_gmm_inputs(work: Workspace, min_rows: int = 1) -> tuple[Sequences, DataFrame]:
    sequences = Sequences.of(*work.model_features(GMM_FEATURES), GMM_FEATURES, min_rows)
    return sequences, work.gmm_models()


def _load_hmm_inputs(work: Workspace, min_rows: int = 1) -> tuple[Sequences, DataFrame]:
    sequences = Sequences.of(*work.model_features(HMM_FEATURES), HMM_FEATURES, min_rows)
    return sequences, work.hmm_models()


def _select_best_models(sequences: Sequences, models: DataFrame) -> DataFrame:
    return hmm.flag_best_model(hmm.score(sequences, models), SCORE_TOLERANCE).filter(
        "is_best"
    )


def _load_best_hmm_inputs(work: Workspace) -> tuple[Sequences, DataFrame]:
    sequences, models = _load_hmm_inputs(work)
    sequences = sequences.stored()
    return sequences, materialize(_select_best_models(sequences, models), "best-models")


def _predict_gmm_labels(work: Workspace) -> tuple[RegimeLabelling, str]:
    sequences, models = _load_gmm_inputs(work)
    return RegimeLabelling.of(gmm.predict(sequences, models)), sequences.time


def _predict_hmm_labels(
    work: Workspace, probabilities: bool = True
) -> tuple[RegimeLabelling, str]:
    sequences, best_models = _load_best_hmm_inputs(work)
    return (
        RegimeLabelling.of(
            hmm.decode(sequences, best_models, probabilities=probabilities)
        ),
        sequences.time,
    )


def _rank_hmm_states(sequences: Sequences, best_models: DataFrame) -> DataFrame:
    return regimes.rank_states(hmm.decode(sequences, best_models, probabilities=False))


def gmm_predict(
    spark: SparkSession,
    input_dir: str,
    lake_root: str | None = None,
    fits: str | None = None,
) -> DataFrame:
    """Label each panel's rows with its stored GMM, keeping probabilities in component order."""
    labelling, time_col = _predict_gmm_labels(
        Workspace(spark, input_dir, lake_root, fits)
    )
    component = col("raw_state").alias("component")
    return labelling.rows.select(
        "panel_id", time_col, component, "regime", *spread("probs", "p_component_")
    )


def gmm_refit(
    spark: SparkSession,
    input_dir: str,
    lake_root: str | None = None,
    fits: str | None = None,
) -> DataFrame:
    """Warm-start each stored GMM on its panel's rows, fit to convergence and save the results."""
    work = Workspace(spark, input_dir, lake_root, fits)
    n_features = len(GMM_FEATURES)
    refits = work.lake.save(
        "models/gmm_refits", gmm.refit(*_load_gmm_inputs(work, MIN_ROWS))
    )
    return replicate_models(
        replicate_models(refits, "component"), "feature_no", n_features
    ).select(
        "panel_id",
        "component",
        "feature_no",
        "rounds",
        expr("weights[component] as weight"),
        expr("means[component][feature_no] as mean"),
        *spread("covariances[component][feature_no]", "cov_", n_features),
    )


def hmm_smooth_transitions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each valid HMM's transition probabilities, smoothed so that none is zero."""
    states = replicate_models(Workspace(spark, input_dir).hmm_models(), "from_state")
    return states.select(
        "model_id", "panel_id", "from_state", *spread("transitions[from_state]", "to_")
    )


def hmm_score(
    spark: SparkSession,
    input_dir: str,
    lake_root: str | None = None,
    fits: str | None = None,
) -> DataFrame:
    """Score each stored HMM by the log-likelihood of its panel's full sequence."""
    scored_df = hmm.score(
        *_load_hmm_inputs(Workspace(spark, input_dir, lake_root, fits))
    )
    return scored_df.select("model_id", "panel_id", "n_rows", "log_likelihood")


def hmm_best_model(
    spark: SparkSession,
    input_dir: str,
    lake_root: str | None = None,
    fits: str | None = None,
) -> DataFrame:
    """Select each panel's highest-likelihood stored HMM, breaking ties by lowest model ID."""
    best_models = _select_best_models(
        *_load_hmm_inputs(Workspace(spark, input_dir, lake_root, fits))
    )
    return best_models.select("panel_id", "model_id", "n_candidates", "log_likelihood")


def hmm_decode(
    spark: SparkSession,
    input_dir: str,
    lake_root: str | None = None,
    fits: str | None = None,
) -> DataFrame:
    """Decode each panel's most likely state sequence using its best stored HMM."""
    sequences, best_models = _load_best_hmm_inputs(
        Workspace(spark, input_dir, lake_root, fits)
    )
    decoded_df = hmm.decode(sequences, best_models, probabilities=False)
    return decoded_df.select("panel_id", sequences.time, "model_id", "raw_state")


def hmm_posteriors(
    spark: SparkSession,
    input_dir: str,
    lake_root: str | None = None,
    fits: str | None = None,
) -> DataFrame:
    """Compute smoothed (full-sequence) and filtered (point-in-time) state probabilities per row."""
    sequences, best_models = _load_best_hmm_inputs(
        Workspace(spark, input_dir, lake_root, fits)
    )
    return hmm.decode(sequences, best_models, path=False).select(
        "panel_id",
        sequences.time,
        *spread("probs", "p_state_"),
        *spread("probs_so_far", "p_so_far_"),
    )


def hmm_rank_states(
    spark: SparkSession,
    input_dir: str,
    lake_root: str | None = None,
    fits: str | None = None,
) -> DataFrame:
    """Rank each panel's states as expansive, neutral or contractive based on their decoded rows."""
    work = Workspace(spark, input_dir, lake_root, fits)
    return regimes.state_scores(_rank_hmm_states(*_load_best_hmm_inputs(work)))


def hmm_label_regimes(
    spark: SparkSession,
    input_dir: str,
    lake_root: str | None = None,
    fits: str | None = None,
) -> DataFrame:
    """Write the regime table using each panel's best stored HMM, without refitting."""
    work = Workspace(spark, input_dir, lake_root, fits)
    labelling, time_col = _predict_hmm_labels(work)
    return publish_regimes(
        work.lake, "hmm", hmm_regime_rows(labelling, time_col), time_col
    )


def hmm_transition_matrix(
    spark: SparkSession,
    input_dir: str,
    lake_root: str | None = None,
    fits: str | None = None,
) -> DataFrame:
    """Export the transition matrix of each panel's best stored HMM, labelled by regime."""
    work = Workspace(spark, input_dir, lake_root, fits)
    sequences, best_models = _load_best_hmm_inputs(work)
    return publish_transitions(
        work.lake, best_models, _rank_hmm_states(sequences, best_models)
    )


def hmm_refit(
    spark: SparkSession,
    input_dir: str,
    lake_root: str | None = None,
    fits: str | None = None,
) -> DataFrame:
    """Warm-start each stored HMM, fit to convergence and save the results."""
    work = Workspace(spark, input_dir, lake_root, fits)
    sequences, models = _load_hmm_inputs(work, MIN_ROWS)
    refits = hmm.flag_best_model(hmm.refit(sequences.stored(), models), SCORE_TOLERANCE)
    return replicate_models(
        work.lake.save("models/hmm_refits", refits), "raw_state"
    ).select(
        "model_id", "raw_state", "panel_id", "log_likelihood", *hmm_state_parameters()
    )


def regime_counts(
    spark: SparkSession, input_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Count each panel's rows per regime for its stored GMM and its best stored HMM."""
    work = Workspace(spark, input_dir, lake_root)
    rankings = run_concurrently(
        spark,
        lambda: regimes.rank_states(gmm.predict(*_load_gmm_inputs(work))),
        lambda: _rank_hmm_states(*_load_best_hmm_inputs(work)),
    )
    gmm_counts, hmm_counts = (
        regimes.count_rows_by_regime(ranking).withColumn("model_kind", lit(model_kind))
        for model_kind, ranking in zip(("gmm", "hmm"), rankings)
    )
    return gmm_counts.unionByName(hmm_counts).select(
        "panel_id", "model_kind", "regime", "n_rows"
    )


def latest_regimes(
    spark: SparkSession,
    input_dir: str,
    lake_root: str | None = None,
    count: int = 12,
    fits: str | None = None,
) -> DataFrame:
    """Return the latest `count` regime labels and their probabilities for each panel."""
    labelling, time_col = _predict_hmm_labels(
        Workspace(spark, input_dir, lake_root, fits)
    )
    latest_df = get_latest_rows(labelling.decoded, ["panel_id"], time_col, count)
    return replace(labelling, decoded=latest_df).rows.select(
        "panel_id",
        time_col,
        "recency",
        "regime",
        *regimes.regime_probability_columns("probs", "p_regime_"),
    )


def regime_spells(
    spark: SparkSession,
    input_dir: str,
    lake_root: str | None = None,
    fits: str | None = None,
) -> DataFrame:
    """List each panel's liquidity cycle phases: runs of consecutive rows in the same regime."""
    labelling, time_col = _predict_hmm_labels(
        Workspace(spark, input_dir, lake_root, fits), probabilities=False
    )
    runs_df = find_runs(
        labelling.rows, Slices.of(labelling.decoded, ["panel_id"], time_col), "regime"
    )
    return runs_df.withColumnsRenamed(
        {"run_no": "spell_no", "next_value": "next_regime"}
    )


def regime_agreement(
    spark: SparkSession, input_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Cross-tabulate the regimes assigned by each panel's stored GMM and best stored HMM."""
    work = Workspace(spark, input_dir, lake_root)
    (gmm_labelling, time_col), (hmm_labelling, _) = run_concurrently(
        spark,
        partial(_predict_gmm_labels, work),
        partial(_predict_hmm_labels, work, probabilities=False),
    )
    join_keys = ["panel_id", time_col]
    joined_df = gmm_labelling.rows.selectExpr(*join_keys, "regime as gmm_regime").join(
        hmm_labelling.rows.selectExpr(*join_keys, "regime as hmm_regime"), join_keys
    )
    return regimes.cross_tabulate(joined_df, "gmm_regime", "hmm_regime")


def regime_hindsight(
    spark: SparkSession,
    input_dir: str,
    lake_root: str | None = None,
    fits: str | None = None,
) -> DataFrame:
    """Cross-tabulate each row's decoded regime against its most likely point-in-time regime."""
    decoded_df = hmm.decode(
        *_load_best_hmm_inputs(Workspace(spark, input_dir, lake_root, fits))
    )
    labelled_df = RegimeLabelling.of(
        decoded_df.withColumn("state_then", regimes.array_argmax("probs_so_far"))
    ).rows
    comparison_df = labelled_df.withColumn(
        "regime_at_the_time", regimes.state_to_regime("state_then")
    )
    return regimes.cross_tabulate(comparison_df, "regime", "regime_at_the_time")
