"""Three-component Gaussian mixture with full covariances (Dempster, Laird and Rubin, 1977)."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tidemark.models import em, starts
from tidemark.models.checks import (
    FINITE,
    POSITIVE,
    combine_checks,
    array_check,
    positive_definite_check,
)
from tidemark.models.lanes import Arrays, Lanes, map_rows
from tidemark.models.regimes import STATES
from tidemark.models.sequences import Sequences
from tidemark.sources.schemas import GMM_FEATURES, GMM_PARAMETERS, VECTOR

# Training settings: random seed, covariance diagonal regularization and stopping criteria.
SEED = 42
RIDGE = 1e-6
TOLERANCE_PER_ROW = 1e-3
MAX_ITERATIONS = 100

_N_FEATURES = len(GMM_FEATURES)
_K_MEANS_ITERATIONS = 25
_SLICES_PER_TASK = 16


def filter_valid_models(models: DataFrame) -> DataFrame:
    """Keep the stored models whose parameters have the expected shapes and form a valid density."""
    conditions = {
        "centers": array_check(_N_FEATURES, FINITE, "x"),
        "scales": array_check(_N_FEATURES, POSITIVE, "x"),
        "weights": array_check(STATES, POSITIVE, "x"),
        "means": array_check(STATES, array_check(_N_FEATURES, FINITE, "x"), "mean"),
        "covariances": array_check(
            STATES, positive_definite_check(_N_FEATURES), "covariance"
        ),
    }
    return models.filter(combine_checks(conditions))


def fit(sequences: Sequences, seed: int = SEED) -> DataFrame:
    """Fit one mixture per panel, reporting its iteration count (`rounds`) and `converged` flag."""
    return em.fit(sequences, [seed], [*_INIT_STEPS, _EM_STEP], _SLICES_PER_TASK).drop(
        "model_id"
    )


def fit_pooled(pooled: Sequences, seed: int = SEED) -> DataFrame:
    """Fit a single mixture to pooled rows. The fit is distributed regardless of the row count."""
    return em.fit(pooled, [seed], [*_INIT_STEPS, _EM_STEP], slices_per_task=0).drop(
        "model_id"
    )


def refit(sequences: Sequences, models: DataFrame) -> DataFrame:
    """Refit each panel's mixture, warm-starting from its current parameters."""
    return em.refit(
        sequences, _with_model_id(models), [_EM_STEP], _SLICES_PER_TASK
    ).drop("model_id")


def predict(sequences: Sequences, models: DataFrame) -> DataFrame:
    """Return each row with its component `probs` and the most likely component as `raw_state`."""
    result_schema = {"raw_state": "int", "probs": VECTOR}
    return map_rows(
        sequences.pair(_with_model_id(models)), _predict, result_schema, ["panel_id"]
    )


def _with_model_id(models: DataFrame) -> DataFrame:
    return models.withColumn("model_id", col("panel_id"))


def _offsets(values: np.ndarray, means: np.ndarray) -> np.ndarray:
    """Subtract each mean from each row, giving lanes x components x features x positions."""
    return values[:, None] - means[..., None]


def _responsibilities(
    lanes: Lanes, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the responsibilities (lanes x components x positions) and per-row log-densities."""
    stddevs = np.sqrt(np.diagonal(lanes["covariances"], axis1=2, axis2=3))
    correlations = lanes["covariances"] / stddevs[..., None] / stddevs[..., None, :]
    # Unlike Cholesky, eigendecomposition works even if rounding has made the matrix singular.
    axis_scales, eigenvectors = np.linalg.eigh(correlations)
    axis_scales = np.sqrt(np.maximum(axis_scales, np.finfo(float).eps))
    whitened = (
        eigenvectors.mT / axis_scales[..., None] / stddevs[..., None, :]
    ) @ offsets
    with np.errstate(divide="ignore"):
        log_normalizer = np.log(np.sqrt(2 * np.pi) * axis_scales * stddevs).sum(axis=2)
        log_peak = np.log(lanes["weights"]) - log_normalizer
    log_joint = log_peak[..., None] - np.square(whitened, out=whitened).sum(axis=2) / 2
    max_log_joint = log_joint.max(axis=1, keepdims=True)
    joint = np.exp(log_joint - max_log_joint)
    total = joint.sum(axis=1, keepdims=True)
    return joint / total, (max_log_joint + np.log(total))[:, 0]


def _predict(lanes: Lanes) -> Arrays:
    probs, _ = _responsibilities(lanes, _offsets(lanes.values, lanes["means"]))
    return {"raw_state": probs.argmax(axis=1).astype(np.int32), "probs": probs.mT}


def _moments(weights: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Compute weighted moments about the current means, which avoids catastrophic cancellation."""
    weighted = offsets * weights[:, :, None]
    moments = weights.sum(axis=2), weighted.sum(axis=3), weighted @ offsets.mT
    return np.concatenate(
        [moment.reshape(len(weights), -1) for moment in moments], axis=1
    )


def _e_step(lanes: Lanes) -> np.ndarray:
    offsets = _offsets(lanes.values, lanes["means"])
    probs, log_density = _responsibilities(lanes, offsets)
    log_likelihood = (log_density * lanes.valid).sum(axis=1)
    return em.as_statistics(
        lanes, log_likelihood, _moments(probs * lanes.valid[:, None], offsets)
    )


def _m_step(models: Arrays, moments: np.ndarray) -> Arrays:
    counts, sums, products = np.split(
        moments, [STATES, STATES * (1 + _N_FEATURES)], axis=1
    )
    is_active = (counts >= em.MIN_EXPECTED_COUNT)[..., None]
    divisor = np.where(is_active, counts[..., None], np.inf)
    shifts = sums.reshape(-1, STATES, _N_FEATURES) / divisor
    scatter = (
        products.reshape(-1, STATES, _N_FEATURES, _N_FEATURES) / divisor[..., None]
    )
    scatter = (scatter + scatter.mT) / 2 - shifts[..., None] * shifts[..., None, :]
    covariances = np.where(np.eye(_N_FEATURES), np.maximum(scatter, 0) + RIDGE, scatter)
    return {
        "weights": counts / counts.sum(axis=1, keepdims=True),
        "means": models["means"] + shifts,
        "covariances": np.where(
            is_active[..., None], covariances, models["covariances"]
        ),
    }


def _cluster_moments(lanes: Lanes) -> np.ndarray:
    return _moments(starts.members(lanes), _offsets(lanes.values, lanes["means"]))


def _init_from_clusters(models: Arrays, moments: np.ndarray) -> Arrays:
    return _m_step(models | {"covariances": np.eye(_N_FEATURES)}, moments)


def _has_converged(gain: np.ndarray, n_rows: np.ndarray) -> np.ndarray:
    return np.abs(gain / n_rows) < TOLERANCE_PER_ROW


_INIT_STEPS = (
    starts.drawing(STATES),
    starts.settling(_K_MEANS_ITERATIONS),
    em.Step(GMM_PARAMETERS, 1, _cluster_moments, _init_from_clusters),
)
_EM_STEP = em.Step(
    GMM_PARAMETERS, MAX_ITERATIONS, _e_step, em.climbing(_m_step, _has_converged)
)
