"""Hidden Markov models with diagonal Gaussian emissions and three states by default.

Any block of rows can be summarized as a single step on the hidden state, a 3 x 3 matrix. A panel's
likelihood comes from the product of these summaries. They also give the boundary conditions for
each block of a split panel, so blocks run independently and match the unsplit result.
"""

from __future__ import annotations

from contextlib import AbstractContextManager
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    collect_list,
    count,
    element_at,
    expr,
    first,
    format_string,
    inline,
    lit,
    size,
    sort_array,
    struct,
    transform,
)

from tidemark.errors import InputError
from tidemark.functions.numbers import is_finite
from tidemark.models import em, forward_backward, starts, viterbi
from tidemark.models.checks import (
    FINITE,
    POSITIVE,
    combine_checks,
    distribution_check,
    array_check,
)
from tidemark.models.lanes import (
    MODEL_KEY,
    Arrays,
    Lanes,
    map_blocks,
    map_models,
    map_rows,
)
from tidemark.models.regimes import STATES
from tidemark.models.sequences import Sequences
from tidemark.operators.windows import get_latest_rows
from tidemark.sources.schemas import (
    HMM_FEATURES,
    HMM_MODELS,
    HMM_PARAMETERS,
    MATRIX,
    VECTOR,
)

# Random seed of the first restart, and the stopping criteria.
BASE_SEED = 42
TOLERANCE = 1e-4
MAX_ITERATIONS = 500

_N_FEATURES = len(HMM_FEATURES)
_SLICES_PER_TASK = 64
# Significant digits kept in restart scores, so that floating-point error does not break ties.
_SCORE_DIGITS = 11
_SUMMARY_SCHEMA = {"log_factor": "double", "product": MATRIX}
_PATH_SUMMARY_SCHEMA = {"best_scores": MATRIX, "tie_ranks": MATRIX}
_BOUNDARY_SCHEMA = {"entering": VECTOR, "leaving": VECTOR}
_PATH_BOUNDARY_SCHEMA = {"path_entering": VECTOR, "path_leaving": VECTOR}


@dataclass(frozen=True)
class Settings:
    """Training hyperparameters: the number of states and restarts, the variance floor, and the
    additive smoothing applied to transitions after fitting."""

    states: int = STATES
    restarts: int = 10
    min_variance: float = 1e-2
    smoothing: float = 1e-3

    def __post_init__(self) -> None:
        if (
            self.states < 2
            or self.restarts < 1
            or min(self.min_variance, self.smoothing) <= 0
        ):
            raise InputError(
                f"training needs two states or more, and positive settings: {self}"
            )

    def for_regimes(self) -> Settings:
        """Return this config, or raise `InputError` unless it has exactly one state per regime."""
        if self.states != STATES:
            raise InputError(f"regimes need {STATES} states, not {self.states}")
        return self

    @property
    def free_parameters(self) -> int:
        """Number of free parameters, given that probabilities sum to 1."""
        return self.states * (self.states + 2 * _N_FEATURES) - 1


def usable_models(models: DataFrame) -> DataFrame:
    """Keep the stored models with the expected shapes, finite values and valid probabilities."""
    conditions = {
        "centers": array_check(_N_FEATURES, FINITE, "x"),
        "scales": array_check(_N_FEATURES, POSITIVE, "x"),
        "start_probs": distribution_check(STATES),
        "transitions": array_check(STATES, distribution_check(STATES), "line"),
        "means": array_check(STATES, array_check(_N_FEATURES, FINITE, "x"), "line"),
        "variances": array_check(
            STATES, array_check(_N_FEATURES, POSITIVE, "x"), "line"
        ),
    }
    return models.filter(combine_checks(conditions))


def smooth_transitions(
    models: DataFrame, smoothing: float = Settings.smoothing
) -> DataFrame:
    """Add `smoothing` to every transition and renormalize each row to avoid zero probabilities."""

    def smooth_row(row: Column) -> Column:
        total = aggregate(row, lit(0.0), lambda acc, p: acc + (p + smoothing))
        return transform(row, lambda p: (p + smoothing) / total)

    return models.withColumn("transitions", transform("transitions", smooth_row))


def get_latest_models(models: DataFrame) -> DataFrame:
    """Return the model with the highest `model_id` for each panel."""
    return get_latest_rows(models, ["panel_id"], "model_id", 1).drop("recency")


def sort_states_by_liquidity(models: DataFrame) -> DataFrame:
    """Renumber each model's states in descending order of mean liquidity."""
    liquidity = "mean[0] * scales[0] + mean[1] * scales[1]"
    order = f"sort_array(transform(means, (mean, s) -> struct(-({liquidity}), s as state))).state"
    return models.withColumn("states", expr(order)).selectExpr(
        *MODEL_KEY,
        "centers",
        "scales",
        "transform(states, s -> start_probs[s]) as start_probs",
        "transform(states, s -> transform(states, t -> transitions[s][t])) as transitions",
        "transform(states, s -> means[s]) as means",
        "transform(states, s -> variances[s]) as variances",
    )


def predict_next_state_probs(probabilities: str) -> Column:
    """Compute one-step-ahead state probabilities from the array column `probabilities`."""
    term = f"{probabilities}[{{0}}] * transitions[{{0}}][{{1}}]"
    sums = (
        " + ".join(term.format(src, dst) for src in range(STATES))
        for dst in range(STATES)
    )
    return array(*map(expr, sums))


def score(sequences: Sequences, models: DataFrame, n_states: int = STATES) -> DataFrame:
    """Score each model on its panel, adding `n_rows` and `log_likelihood`.

    `last_probs` and `last_time` are the state probabilities and time of the panel's last row.
    """
    block_stats = {
        "n_rows": size("rows"),
        "last_time": element_at("rows", -1)[sequences.time],
    }
    paired = sequences.pair(models).withColumns(block_stats)
    per_model = (
        map_blocks(paired, forward_backward.summarize, _SUMMARY_SCHEMA)
        .groupBy(*MODEL_KEY)
        .agg(
            first(struct(*models.columns)).alias("model"),
            F.sum("n_rows").alias("n_rows"),
            F.max("last_time").alias("last_time"),
            sort_array(collect_list(struct("block", *_SUMMARY_SCHEMA))).alias(
                "summaries"
            ),
        )
    )
    score_cols = inline(array(_forward_pass(range(n_states))))
    return per_model.select("model.*", "n_rows", "last_time", score_cols)


def _forward_pass(states: range) -> Column:
    """Multiply the `summaries` in order, normalizing each step and accumulating the log scale."""
    total = f"({' + '.join(f'so_far.weights[{state}]' for state in states)})"
    term = f"so_far.weights[{{0}}] / {total} * step.product[{{0}}][{{1}}]"
    weights = ", ".join(
        " + ".join(term.format(src, dst) for src in states) for dst in states
    )
    return expr(f"""aggregate(
        summaries,
        named_struct('weights', array_repeat(1D / {len(states)}, {len(states)}), 'log_factor', 0D),
        (so_far, step) -> named_struct(
            'weights', array({weights}),
            'log_factor', so_far.log_factor + ln({total}) + step.log_factor),
        so_far -> named_struct(
            'log_likelihood', so_far.log_factor + ln({total}),
            'last_probs', transform(so_far.weights, weight -> weight / {total})))""")


def flag_best_model(scored: DataFrame, tolerance: float = 0.0) -> DataFrame:
    """Add each panel's `n_candidates` and flag its highest-likelihood model with `is_best`.

    Scores within the relative `tolerance` of the highest are tied. Ties go to the lowest id.
    """
    window = Window.partitionBy("panel_id")
    log_lik = col("log_likelihood")
    stats = {
        "highest": F.max(log_lik).over(window),
        "n_candidates": count("*").over(window),
    }
    tied_id = expr(
        f"if(highest - log_likelihood <= abs(highest) * {tolerance}D, model_id, null)"
    )
    return (
        scored.filter(is_finite(log_lik))
        .withColumns(stats)
        .withColumn("is_best", col("model_id") == F.min(tied_id).over(window))
        .drop("highest")
    )


def fit_restarts(sequences: Sequences, config: Settings = Settings()) -> DataFrame:
    """Fit each panel once per restart, then smooth and score the fits and flag the best."""
    initialize = partial(forward_backward.start, min_variance=config.min_variance)
    steps = (
        starts.drawing(config.states),
        em.Step(HMM_PARAMETERS, 1, starts.cluster_sums, initialize),
        _baum_welch(config.min_variance),
    )
    seeds = range(BASE_SEED, BASE_SEED + config.restarts)
    fits = smooth_transitions(
        em.fit(sequences, seeds, steps, _SLICES_PER_TASK), config.smoothing
    )
    rounded = format_string(f"%.{_SCORE_DIGITS - 1}e", "log_likelihood").try_cast(
        "double"
    )
    scored = score(sequences, fits, config.states).withColumn("log_likelihood", rounded)
    return flag_best_model(scored.filter(col("n_rows") >= config.states)).drop(
        "n_candidates"
    )


def shared_cache(sequences: Sequences) -> AbstractContextManager:
    """Share cached rows across concurrent fits, so the first to finish does not unpersist them."""
    return em.shared_cache(sequences, _SLICES_PER_TASK)


def refit(sequences: Sequences, models: DataFrame) -> DataFrame:
    """Refit each model, warm-starting from its current parameters, then smooth and score it."""
    fits = em.refit(
        sequences, models, [_baum_welch(Settings.min_variance)], _SLICES_PER_TASK
    )
    return score(sequences, smooth_transitions(fits))


def decode(
    sequences: Sequences,
    models: DataFrame,
    path: bool = True,
    probabilities: bool = True,
) -> DataFrame:
    """Decode the hidden state of every row. Expects one model per panel.

    `path` adds `raw_state`, the row's state on the Viterbi path. `probabilities` adds the smoothed
    `probs` (given all rows) and the filtered `probs_so_far` (given rows up to the current one).
    """
    result_schema = {"raw_state": "int"} if path else {}
    result_schema |= {"probs": VECTOR, "probs_so_far": VECTOR} if probabilities else {}

    def decode_lanes(lanes: Lanes) -> Arrays:
        best_path = viterbi.decode_best_path(lanes) if path else {}
        return best_path | (forward_backward.posteriors(lanes) if probabilities else {})

    models = models.select(*HMM_MODELS)
    decoded = map_rows(
        sequences.up_to(1).pair(models), decode_lanes, result_schema, MODEL_KEY
    )
    if split := sequences.longer_than(1):
        split_blocks = _join_block_boundaries(split, models, path)
        return decoded.unionByName(
            map_rows(split_blocks, decode_lanes, result_schema, MODEL_KEY)
        )
    return decoded


def _join_block_boundaries(
    split: Sequences, models: DataFrame, path: bool = False
) -> DataFrame:
    """Join each block to its panel's models and the boundary conditions from the other blocks."""
    summary_schema = _SUMMARY_SCHEMA | (_PATH_SUMMARY_SCHEMA if path else {})
    boundary_schema = _BOUNDARY_SCHEMA | (_PATH_BOUNDARY_SCHEMA if path else {})

    def summarize(lanes: Lanes) -> Arrays:
        return forward_backward.summarize(lanes) | (
            viterbi.summarize(lanes) if path else {}
        )

    def link_blocks(blocks: Arrays) -> Arrays:
        return forward_backward.link(blocks) | (viterbi.link(blocks) if path else {})

    summaries = map_blocks(split.pair(models), summarize, summary_schema)
    return split.attach(
        map_models(summaries, link_blocks, boundary_schema).drop(*summary_schema)
    )


def _baum_welch(min_variance: float) -> em.Step:
    m_step = partial(forward_backward.maximize, min_variance=min_variance)
    update = em.climbing(m_step, lambda gain, n_rows: gain < TOLERANCE)
    return em.Step(
        HMM_PARAMETERS,
        MAX_ITERATIONS,
        forward_backward.expect,
        update,
        pair=_join_block_boundaries,
    )
