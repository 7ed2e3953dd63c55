"""Walk-forward regime labelling: each period's model is fit on earlier rows to avoid look-ahead."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, monotonically_increasing_id, trunc

from tidemark.errors import InputError
from tidemark.models import hmm
from tidemark.models.em import MIN_ROWS
from tidemark.models.regimes import array_argmax, spread
from tidemark.models.scaling import complete_cases
from tidemark.models.sequences import Sequences
from tidemark.operators.joins import BYTES_PER_NUMBER, join_skew_aware
from tidemark.operators.windows import ordered_window
from tidemark.plans.regime_tables import publish_regimes
from tidemark.plans.workspace import Workspace
from tidemark.session import materialize_with_metrics
from tidemark.sources.schemas import HMM_FEATURES

REFIT_INTERVALS = ("week", "month", "quarter", "year")
MIN_TRAINING_ROWS = 90


def regimes_walk_forward(
    spark: SparkSession,
    input_dir: str,
    lake_root: str | None = None,
    refit_every: str = "quarter",
    min_training_rows: int = MIN_TRAINING_ROWS,
) -> DataFrame:
    """Rebuild the point-in-time regime history using an expanding training window.

    At the start of each period, a panel's latest stored model is refitted on all earlier rows. The
    refit is saved and used to compute filtered probabilities for each row in that period.
    """
    if refit_every not in REFIT_INTERVALS:
        raise InputError(f"models are refitted every {' or '.join(REFIT_INTERVALS)}")
    workspace = Workspace(spark, input_dir, lake_root)
    features, time_col = workspace.model_features(HMM_FEATURES)
    complete_df = complete_cases(features, time_col, HMM_FEATURES)
    complete_df = complete_df.withColumn(
        "period", trunc(col(time_col).cast("date"), refit_every)
    )
    schedule_df = _build_refit_schedule(
        complete_df,
        hmm.get_latest_models(workspace.hmm_models()),
        max(min_training_rows, MIN_ROWS),
    )
    schedule_df, (n_refits,) = materialize_with_metrics(
        schedule_df, "refits", count("*")
    )
    refit_metadata = schedule_df.select(
        "fit_no", "panel_id", "trained_before", "trained_rows"
    )
    size_in_bytes = n_refits * len(refit_metadata.columns) * BYTES_PER_NUMBER
    joined_df = join_skew_aware(
        complete_df, refit_metadata, ["panel_id"], size_in_bytes
    )

    def build_sequences(condition: str) -> Sequences:
        return Sequences.of(
            _key_refits_as_panels(joined_df.filter(condition)), time_col, HMM_FEATURES
        ).stored()

    refits = hmm.refit(
        build_sequences("period < trained_before"), _key_refits_as_panels(schedule_df)
    )
    refits = refits.drop("panel_id").join(
        refit_metadata.select("fit_no", "panel_id"), "fit_no"
    )
    refits = workspace.lake.save("models/hmm_walk_forward_fits", refits)

    inference_models = _key_refits_as_panels(refits).withColumn(
        "start_probs", hmm.predict_next_state_probs("last_probs")
    )
    period_sequences = build_sequences("period = trained_before")
    decoded_df = hmm.decode(
        period_sequences, hmm.sort_states_by_liquidity(inference_models), path=False
    )
    labelled_df = decoded_df.withColumnRenamed("panel_id", "fit_no").join(
        refit_metadata, "fit_no"
    )
    regimes_df = labelled_df.select(
        "panel_id",
        time_col,
        "trained_before",
        "trained_rows",
        array_argmax("probs_so_far").alias("regime"),
        *spread("probs_so_far", "p_regime_"),
    )
    return publish_regimes(workspace.lake, "walk_forward", regimes_df, time_col)


def _build_refit_schedule(
    rows: DataFrame, models: DataFrame, min_rows: int
) -> DataFrame:
    """Join each panel's model to every non-empty period with at least `min_rows` earlier rows."""
    preceding_window = ordered_window(["panel_id"], "period").rowsBetween(
        Window.unboundedPreceding, -1
    )
    return (
        rows.groupBy("panel_id", "period")
        .count()
        .withColumn("trained_rows", F.sum("count").over(preceding_window))
        .filter(col("trained_rows") >= min_rows)
        .select("panel_id", col("period").alias("trained_before"), "trained_rows")
        .join(models, "panel_id")
        .sortWithinPartitions("panel_id", "trained_before")
        .withColumn("fit_no", monotonically_increasing_id())
    )


def _key_refits_as_panels(rows: DataFrame) -> DataFrame:
    """Set `panel_id` to `fit_no` so that the model code treats each refit as its own sequence."""
    return rows.withColumn("panel_id", col("fit_no"))
