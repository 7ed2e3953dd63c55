"""Track each panel's current regime using a stored hidden Markov model."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, when
from pyspark.sql.streaming import StreamingQuery

from tidemark.models import hmm
from tidemark.models.regimes import STATES, array_argmax, spread
from tidemark.models.scaling import complete_cases
from tidemark.models.sequences import Sequences
from tidemark.operators.joins import BYTES_PER_NUMBER, join_skew_aware
from tidemark.sources.lake import Lake
from tidemark.sources.schemas import HMM_FEATURES
from tidemark.streaming.batches import (
    prune_to_panel_buckets,
    panel_bucket,
    start_merge_stream,
)

_TIME_COLUMN = "observed_at"


def _get_resume_points(
    batch_df: DataFrame, regimes_df: DataFrame, models_df: DataFrame
) -> DataFrame:
    """Return the model for each panel in the batch, initialized to resume scoring.

    If all of a panel's new rows follow its last scored row, the model resumes from the stored state
    probabilities, which summarize the first `rows_before` rows. Otherwise `rows_before` is 0.
    """
    first_times_df = batch_df.groupBy("panel_id").agg(
        F.min(_TIME_COLUMN).alias("first_new")
    )
    is_in_order = col("first_new") > col(_TIME_COLUMN)
    start_probs = when(
        is_in_order, hmm.predict_next_state_probs("last_probs")
    ).otherwise(col("start_probs"))
    return (
        models_df.join(first_times_df, "panel_id")
        .join(regimes_df, ["panel_id", "model_id"], "left")
        .withColumn(
            "last_probs", array(*(f"p_regime_{state}" for state in range(STATES)))
        )
        .withColumn("start_probs", start_probs)
        .withColumn("rows_before", when(is_in_order, col("n_rows")).otherwise(0))
        .select(*models_df.columns, "rows_before")
    )


def _filter_to_panels(df: DataFrame, panels_df: DataFrame) -> DataFrame:
    size_in_bytes = panels_df.count() * BYTES_PER_NUMBER
    return join_skew_aware(
        prune_to_panel_buckets(df, panels_df),
        panels_df.select("panel_id"),
        ["panel_id"],
        size_in_bytes,
    )


def stream_current_regimes(
    features_df: DataFrame,
    models_df: DataFrame,
    lake: Lake,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that updates `current_regimes` using each panel's latest smoothed model.

    In-order rows are scored incrementally. A late or replayed row reruns the forward filter from
    the panel's first row, so the full feature history is retained.
    """
    regimes_table = lake.current_regimes
    history_table = lake.streamed_features
    models_df = lake.stage(
        "streams/models", hmm.sort_states_by_liquidity(hmm.get_latest_models(models_df))
    )

    def merge_batch(batch_df: DataFrame, _: str) -> None:
        batch_df = history_table.add_change(
            batch_df.select("*", panel_bucket()).dropDuplicates(history_table.key)
        )
        resume_df = lake.stage(
            "streams/starts",
            _get_resume_points(batch_df, regimes_table.read_or_empty(), models_df),
        )
        rescore_df = _filter_to_panels(
            history_table.read(), resume_df.filter("rows_before = 0")
        )
        incremental_df = _filter_to_panels(
            batch_df, resume_df.filter("rows_before > 0")
        )
        scored_df = hmm.score(
            Sequences.of(
                rescore_df.unionByName(incremental_df), _TIME_COLUMN, HMM_FEATURES
            ),
            resume_df,
        )
        regimes_table.add_change(
            scored_df.select(
                "panel_id",
                "model_id",
                col("last_time").alias(_TIME_COLUMN),
                expr("rows_before + n_rows as n_rows"),
                array_argmax("last_probs").alias("regime"),
                *spread("last_probs", "p_regime_"),
            )
        )

    complete_df = complete_cases(features_df, _TIME_COLUMN, HMM_FEATURES)
    return start_merge_stream(
        complete_df,
        lake,
        "current_regimes",
        merge_batch,
        [regimes_table, history_table],
        interval,
    )
