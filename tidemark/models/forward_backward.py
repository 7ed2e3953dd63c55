"""The forward-backward algorithm and Baum-Welch training over blocks of rows (Rabiner, 1989).

When a panel spans multiple blocks, each block's `entering` and `leaving` columns hold the forward
message from earlier rows and the backward message from later rows.
"""

from __future__ import annotations

import numpy as np

from tidemark.models import em, starts
from tidemark.models.chains import SUM_PRODUCT, MatrixChain, Semiring
from tidemark.models.lanes import Arrays, Lanes

# Training can drive a transition probability to zero. This floor keeps every product positive.
_MIN_TRANSITION = 1e-140

_INITIAL_SELF_TRANSITION_PROB = 0.95


def log_emissions(lanes: Lanes) -> np.ndarray:
    """Compute log emission densities, as states x lanes x positions.

    A panel's first row also includes the log start probabilities.
    """
    log_probs = np.empty((lanes["means"].shape[1], *lanes.valid.shape))
    for state in range(len(log_probs)):
        squared_diffs = np.square(lanes.values - lanes["means"][:, state, :, None])
        np.matmul(
            -0.5 / lanes["variances"][:, state, None],
            squared_diffs,
            out=log_probs[state, :, None],
        )
    log_probs -= np.log(2 * np.pi * lanes["variances"]).sum(axis=2).T[..., None] / 2
    is_first_block = lanes["block"] == 0
    with np.errstate(divide="ignore"):
        log_probs[:, is_first_block, 0] += np.log(
            lanes["start_probs"][is_first_block].T
        )
    return log_probs


def build_step_matrices(
    semiring: Semiring, lanes: Lanes, transitions: np.ndarray, emissions: np.ndarray
) -> np.ndarray:
    """Build each row's matrix of transition weights times the target state's emission weight."""
    steps = np.empty((len(emissions), *emissions.shape))
    semiring.times(transitions.transpose(1, 2, 0)[..., None], emissions, out=steps)
    is_first_block = lanes["block"] == 0
    steps[:, :, is_first_block, 0] = emissions[:, is_first_block, 0]
    np.copyto(steps, semiring.identity(len(emissions)), where=~lanes.valid)
    return steps


class _ForwardBackward:
    """A scaled forward-backward pass that marginalizes over all state paths."""

    def __init__(self, lanes: Lanes):
        log_probs = log_emissions(lanes)
        max_log_probs = log_probs.max(axis=0)
        log_probs -= max_log_probs
        self.lanes = lanes
        self.moves = np.maximum(lanes["transitions"], _MIN_TRANSITION)
        self.emissions = np.exp(log_probs, out=log_probs)
        self.chain = MatrixChain(
            SUM_PRODUCT,
            build_step_matrices(SUM_PRODUCT, lanes, self.moves, self.emissions),
        )
        self.log_factor = self.chain.log_factor() + (max_log_probs * lanes.valid).sum(
            axis=1
        )

    def messages(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return three unnormalized messages per row, each as lanes x states x positions.

        These are the previous row's forward probabilities, this row's predicted state
        probabilities, and the likelihood of this and all later rows.
        """
        columns = self.lanes.columns
        prev_forward = self.chain.before(columns.get("entering")).swapaxes(0, 1)
        predicted = self.moves.mT @ prev_forward
        predicted[columns["block"] == 0, :, 0] = 1
        evidence = self.chain.after(columns.get("leaving"))
        evidence *= self.emissions
        return prev_forward, predicted, evidence.swapaxes(0, 1)


def _normalize(weights: np.ndarray) -> np.ndarray:
    return weights / weights.sum(axis=1, keepdims=True)


def posteriors(lanes: Lanes) -> Arrays:
    """Return each row's smoothed (`probs`) and filtered (`probs_so_far`) state probabilities."""
    inference = _ForwardBackward(lanes)
    _, predicted, evidence = inference.messages()
    return {
        "probs": _normalize(predicted * evidence).mT,
        "probs_so_far": _normalize(predicted * inference.emissions.swapaxes(0, 1)).mT,
    }


def summarize(lanes: Lanes) -> Arrays:
    """Reduce each block to one step matrix: its likelihood for each entry and exit state pair."""
    inference = _ForwardBackward(lanes)
    return {
        "log_factor": inference.log_factor,
        "product": inference.chain.product.transpose(2, 0, 1),
    }


def link(blocks: Arrays) -> Arrays:
    """Compute the forward and backward boundary messages for each block of a panel."""
    products = blocks["product"]
    chain = MatrixChain(SUM_PRODUCT, products.transpose(1, 2, 0)[:, :, None])
    return {
        "entering": chain.before()[:, 0, : len(products)].T,
        "leaving": chain.after()[:, 0, : len(products)].T,
    }


def start(models: Arrays, cluster_sums: np.ndarray, min_variance: float) -> Arrays:
    """Initialize states from rough clusters, with seeded transitions that favor self-transitions.

    Fully converged clusters would be identical for most seeds, so restarts would gain little.
    """
    means, variances = starts.cluster_shapes(models["means"], cluster_sums)
    num_models, num_states, _ = means.shape
    rngs = (np.random.default_rng([seed, 1]) for seed in models["model_id"])
    random_transitions = np.array(
        [rng.dirichlet(np.ones(num_states), num_states) for rng in rngs]
    )
    return {
        "start_probs": np.full((num_models, num_states), 1 / num_states),
        "transitions": _INITIAL_SELF_TRANSITION_PROB * np.eye(num_states)
        + (1 - _INITIAL_SELF_TRANSITION_PROB) * random_transitions,
        "means": means,
        "variances": np.maximum(variances, min_variance),
    }


def expect(lanes: Lanes) -> np.ndarray:
    """Run the E-step, returning each block's log-likelihood contribution and sufficient statistics.

    The statistics are the expected start, transition and state counts, and the weighted sums and
    sums of squares of the observations.
    """
    inference = _ForwardBackward(lanes)
    prev_forward, predicted, evidence = inference.messages()
    occupancy = predicted * evidence
    scale = lanes.valid[:, None] / occupancy.sum(axis=1, keepdims=True)
    occupancy *= scale
    evidence *= scale
    is_first_block = lanes["block"] == 0
    evidence[is_first_block, :, 0] = 0

    entry_probs = _normalize(prev_forward[..., 0])
    scaled_likelihood = (entry_probs * inference.chain.product.sum(axis=1).T).sum(
        axis=1
    )
    return em.as_statistics(
        lanes,
        inference.log_factor + np.log(scaled_likelihood),
        occupancy[..., 0] * is_first_block[:, None],
        inference.moves * (prev_forward @ evidence.mT),
        occupancy.sum(axis=2),
        occupancy @ lanes.values.mT,
        occupancy @ np.square(lanes.values).mT,
    )


def maximize(models: Arrays, statistics: np.ndarray, min_variance: float) -> Arrays:
    """Run the M-step, returning maximum-likelihood parameters from the summed `expect` results."""
    _, num_states, num_features = shape = models["means"].shape
    split_indices = np.cumsum(
        [num_states, num_states * num_states, num_states, num_states * num_features]
    )
    start_counts, transition_counts, state_counts, sums, sums_of_squares = np.split(
        statistics, split_indices, axis=1
    )
    transition_counts = transition_counts.reshape(-1, num_states, num_states)
    state_counts = state_counts[..., None]
    outgoing_counts = transition_counts.sum(axis=2, keepdims=True)
    has_transitions = outgoing_counts >= em.MIN_EXPECTED_COUNT
    has_observations = state_counts >= em.MIN_EXPECTED_COUNT
    with np.errstate(all="ignore"):
        means = sums.reshape(shape) / state_counts
        variances = np.maximum(
            sums_of_squares.reshape(shape) / state_counts - means * means, min_variance
        )
        return {
            "start_probs": _normalize(start_counts),
            "transitions": np.where(
                has_transitions,
                transition_counts / outgoing_counts,
                models["transitions"],
            ),
            "means": np.where(has_observations, means, models["means"]),
            "variances": np.where(has_observations, variances, models["variances"]),
        }
