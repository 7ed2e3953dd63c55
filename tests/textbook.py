"""Reference HMM and GMM implementations: one sequence at a time, row by row, in log space."""

from __future__ import annotations

import numpy as np
import pandas as pd

from tests.support import read_input

Model = dict[str, np.ndarray]

HMM_SHAPES = {
    "centers": (4,),
    "scales": (4,),
    "start_probs": (3,),
    "transitions": (3, 3),
    "means": (3, 4),
    "variances": (3, 4),
}
GMM_SHAPES = {
    "centers": (6,),
    "scales": (6,),
    "weights": (3,),
    "means": (3, 6),
    "covariances": (3, 6, 6),
}


def log(values: np.ndarray) -> np.ndarray:
    with np.errstate(divide="ignore"):
        return np.log(values)


def softmax(logits: np.ndarray, axis=-1) -> np.ndarray:
    weights = np.exp(logits - logits.max(axis=axis, keepdims=True))
    return weights / weights.sum(axis=axis, keepdims=True)


def load_panels(
    input_dir: str, features: tuple[str, ...], min_rows: int = 1
) -> dict[int, pd.DataFrame]:
    """Load each panel in time order, dropping rows with missing or non-finite features."""
    df = pd.DataFrame(read_input(input_dir, "regime_features"))
    df = df[np.isfinite(df[list(features)]).all(axis=1)].sort_values("observed_at")
    return {
        panel_id: group
        for panel_id, group in df.groupby("panel_id")
        if len(group) >= min_rows
    }


def scale_features(
    df: pd.DataFrame, features: tuple[str, ...], model: Model | None = None
) -> np.ndarray:
    """Scale features with the model's centers and scales, or z-score them if no model is given."""
    values = df[list(features)].to_numpy()
    if model:
        return (values - model["centers"]) / model["scales"]
    has_variance = np.ptp(values, axis=0) > 0
    return (
        has_variance
        * (values - values.mean(axis=0))
        / np.where(has_variance, values.std(axis=0), 1)
    )


def regime_order(df: pd.DataFrame, states: np.ndarray) -> list[int]:
    """Sort states by descending mean liquidity score, with unvisited states last."""
    scores = (df.netliq_z252 + df.gcb_z252).groupby(states).mean()
    return sorted(range(3), key=lambda state: -scores.get(state, -np.inf))


def _load_valid_models(
    input_dir: str, table: str, shapes: dict[str, tuple]
) -> list[Model]:
    models = []
    for row in read_input(input_dir, table):
        try:
            model = row | {name: np.array(row[name], float) for name in shapes}
        except ValueError:
            continue
        if all(
            model[k].shape == shapes[k] and np.isfinite(model[k]).all() for k in shapes
        ):
            models.append(model)
    return [model for model in models if (model["scales"] > 0).all()]


def smoothed(model: Model) -> Model:
    unnormalized = model["transitions"] + 0.001
    return model | {
        "transitions": unnormalized / unnormalized.sum(axis=1, keepdims=True)
    }


def load_valid_hmms(input_dir: str) -> list[Model]:
    """Load the valid stored hidden Markov models and smooth their transition matrices."""

    def is_valid(model: Model) -> bool:
        distributions = np.vstack([model["start_probs"], model["transitions"]])
        is_normalized = np.allclose(distributions.sum(axis=1), 1, rtol=0, atol=1e-6)
        return (
            is_normalized
            and (distributions >= 0).all()
            and (model["variances"] > 0).all()
        )

    return list(
        map(
            smoothed,
            filter(is_valid, _load_valid_models(input_dir, "hmm_models", HMM_SHAPES)),
        )
    )


def load_valid_gmms(input_dir: str) -> list[Model]:
    """Load the valid stored Gaussian mixture models."""

    def is_valid(model: Model) -> bool:
        try:
            np.linalg.cholesky(model["covariances"])
        except np.linalg.LinAlgError:
            return False
        is_symmetric = np.allclose(model["covariances"], model["covariances"].mT)
        return is_symmetric and (model["weights"] > 0).all()

    return list(
        filter(is_valid, _load_valid_models(input_dir, "gmm_models", GMM_SHAPES))
    )


def emissions(model: Model, x: np.ndarray) -> np.ndarray:
    """Return emission log-densities with shape (rows, states)."""
    distances = (x[:, None] - model["means"]) ** 2 / model["variances"]
    return -(distances + np.log(2 * np.pi * model["variances"])).sum(axis=2) / 2


def forward_backward(model: Model, x: np.ndarray) -> tuple[float, np.ndarray, ...]:
    """Return the log-likelihood, filtered and smoothed posteriors, and expected transition counts."""
    log_probs = emissions(model, x)
    log_trans = log(model["transitions"])
    log_probs[0] += log(model["start_probs"])
    row_max = log_probs.max(axis=1, keepdims=True)
    log_probs -= row_max
    alpha = log_probs.copy()
    beta = np.zeros_like(log_probs)
    for t in range(1, len(x)):
        alpha[t] += np.logaddexp.reduce(alpha[t - 1, :, None] + log_trans, axis=0)
        beta[-t - 1] = np.logaddexp.reduce(log_trans + log_probs[-t] + beta[-t], axis=1)
    xi = softmax(
        alpha[:-1, :, None] + log_trans + (log_probs + beta)[1:, None], axis=(1, 2)
    )
    log_likelihood = np.logaddexp.reduce(alpha[-1]) + row_max.sum()
    return log_likelihood, softmax(alpha), softmax(alpha + beta), xi.sum(axis=0)


def viterbi(model: Model, x: np.ndarray) -> np.ndarray:
    log_probs, backpointers = emissions(model, x), []
    best_scores = log(model["start_probs"]) + log_probs[0]
    for row in log_probs[1:]:
        candidates = (best_scores - best_scores.max())[:, None] + log(
            model["transitions"]
        )
        backpointers.append(candidates.argmax(axis=0))
        best_scores = candidates.max(axis=0) + row
    path = [best_scores.argmax()]
    for backpointer in reversed(backpointers):
        path.append(backpointer[path[-1]])
    return np.array(path[::-1])


def reestimate_hmm(
    model: Model, x: np.ndarray, posteriors: np.ndarray, trans_counts: np.ndarray
) -> Model:
    params = {
        name: model[name].copy() for name in ("transitions", "means", "variances")
    }
    for state, weights in enumerate(posteriors.T):
        if trans_counts[state].sum() >= 1e-6:
            params["transitions"][state] = (
                trans_counts[state] / trans_counts[state].sum()
            )
        if weights.sum() >= 1e-6:
            params["means"][state] = np.average(x, axis=0, weights=weights)
            variance = np.average(
                (x - params["means"][state]) ** 2, axis=0, weights=weights
            )
            params["variances"][state] = np.maximum(variance, 0.01)
    return model | params | {"start_probs": posteriors[0]}


def baum_welch(model: Model, x: np.ndarray, max_iter: int = 500) -> Model:
    prev_log_likelihood = -np.inf
    for _ in range(max_iter):
        log_likelihood, _, posteriors, trans_counts = forward_backward(model, x)
        model = reestimate_hmm(model, x, posteriors, trans_counts)
        if log_likelihood - prev_log_likelihood < 1e-4:
            break
        prev_log_likelihood = log_likelihood
    return model


def mixture_scores(model: Model, x: np.ndarray) -> np.ndarray:
    """Return log(weight * density) with shape (rows, components)."""
    log_probs = []
    for weight, mean, covariance in zip(
        model["weights"], model["means"], model["covariances"]
    ):
        distances = ((x - mean) * np.linalg.solve(covariance, (x - mean).T).T).sum(
            axis=1
        )
        log_probs.append(
            log(weight) - (distances + np.linalg.slogdet(2 * np.pi * covariance)[1]) / 2
        )
    return np.column_stack(log_probs)


def reestimate_mixture(model: Model, x: np.ndarray, posteriors: np.ndarray) -> Model:
    means = np.array(model["means"])
    covariances = np.array(model["covariances"])
    for component, weights in enumerate(posteriors.T):
        if weights.sum() >= 1e-6:
            means[component] = np.average(x, axis=0, weights=weights)
            covariances[component] = np.cov(
                x.T, aweights=weights, ddof=0
            ) + 1e-6 * np.eye(6)
    return model | {
        "weights": posteriors.mean(axis=0),
        "means": means,
        "covariances": covariances,
    }


def fit_mixture(model: Model, x: np.ndarray) -> tuple[Model, int]:
    prev_log_likelihood = -np.inf
    for iteration in range(1, 101):
        log_probs = mixture_scores(model, x)
        log_likelihood = np.logaddexp.reduce(log_probs, axis=1).mean()
        model = reestimate_mixture(model, x, softmax(log_probs))
        if abs(log_likelihood - prev_log_likelihood) < 1e-3:
            break
        prev_log_likelihood = log_likelihood
    return model, iteration
