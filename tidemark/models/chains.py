"""Prefix and suffix products of a sequence of small matrices.

The forward, backward and Viterbi recursions are all such products (Hassan, Särkkä and
García-Fernández, "Temporal Parallelization of Inference in Hidden Markov Models", 2021). Products
are associative, so per-row matrices are multiplied pairwise in a few vectorized operations, and
per-block products are combined across tasks in the same way.

Matrices are laid out as rows x columns x lanes x positions.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Semiring:
    """The matrix multiplication, scalar multiplication and rescaling operations of a semiring."""

    matmul: Callable[[np.ndarray, np.ndarray], np.ndarray]
    times: np.ufunc
    cancel: np.ufunc
    zero: float
    one: float

    def identity(self, size: int) -> np.ndarray:
        """Return the identity matrix, broadcastable over lanes and positions."""
        return np.where(np.eye(size), self.one, self.zero)[..., None, None]

    def product(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the matrix products rescaled by their largest entries, and those scale factors."""
        result = self.matmul(left, right)
        scale = result.max(axis=(0, 1))
        return self.cancel(result, scale, out=result), scale


def _sum_product_matmul(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.einsum("ij...,jk...->ik...", left, right)


def _max_plus_matmul(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (left[:, :, None] + right).max(axis=1)


SUM_PRODUCT = Semiring(_sum_product_matmul, np.multiply, np.divide, zero=0.0, one=1.0)
MAX_PLUS = Semiring(_max_plus_matmul, np.add, np.subtract, zero=-np.inf, one=0.0)


class MatrixChain:
    """A tree of pairwise products of each lane's `steps`. All results are up to a scale factor."""

    def __init__(self, semiring: Semiring, steps: np.ndarray):
        identity = semiring.identity(len(steps))
        self._ring = semiring
        self._pairs = []
        self._peaks = []
        while steps.shape[-1] > 1:
            if steps.shape[-1] % 2:
                steps = np.concatenate(
                    [steps, np.broadcast_to(identity, steps[..., :1].shape)], -1
                )
            pair = steps[..., 0::2].copy(), steps[..., 1::2].copy()
            steps, scale = semiring.product(*pair)
            self._pairs.append(pair)
            self._peaks.append(scale)
        self.product = steps[..., 0]

    def log_factor(self) -> np.ndarray:
        """Return the log of the scale factor removed from `product`, for a sum-product chain."""
        return sum(np.log(scale).sum(axis=-1) for scale in self._peaks)

    def before(self, initial: np.ndarray | None = None) -> np.ndarray:
        """Return `initial` times each exclusive prefix product, as states x lanes x positions."""
        vectors = self._boundary(initial)[None]
        for left, _ in reversed(self._pairs):
            vectors = vectors[..., : left.shape[-1]]
            vectors = _interleave(vectors, self._ring.product(vectors, left)[0])
        return vectors[0]

    def after(self, terminal: np.ndarray | None = None) -> np.ndarray:
        """Return each exclusive suffix product times `terminal`, as states x lanes x positions."""
        vectors = self._boundary(terminal)[:, None]
        for _, right in reversed(self._pairs):
            vectors = vectors[..., : right.shape[-1]]
            vectors = _interleave(self._ring.product(right, vectors)[0], vectors)
        return vectors[:, 0]

    def _boundary(self, vectors: np.ndarray | None) -> np.ndarray:
        """Convert lanes x states vectors to states x lanes x 1, defaulting to uniform weights."""
        if vectors is None:
            return np.full((*self.product.shape[1:], 1), self._ring.one)
        return vectors.T[..., None]


def _interleave(even: np.ndarray, odd: np.ndarray) -> np.ndarray:
    interleaved = np.empty((*even.shape[:-1], 2 * even.shape[-1]))
    interleaved[..., 0::2], interleaved[..., 1::2] = even, odd
    return interleaved
