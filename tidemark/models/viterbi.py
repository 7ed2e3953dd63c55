"""Blockwise Viterbi decoding of the most likely state path.

Ties between paths go to the lower state, comparing from the last row backward. Each block of a
split panel has `path_entering` and `path_leaving` scores that fix its boundary states.
"""

from __future__ import annotations

import numpy as np

from tidemark.models.chains import MAX_PLUS, MatrixChain
from tidemark.models.forward_backward import log_emissions, build_step_matrices
from tidemark.models.lanes import Arrays, Lanes
from tidemark.models.regimes import STATES

# Scores are rounded to multiples of this, so their sums are exact in any order and the path
# does not depend on block boundaries.
_SCORE_RESOLUTION = 2.0**-36

# Row `state` is 0 for that state and -inf elsewhere, which masks out every other state.
_MAX_PLUS_IDENTITY = np.where(np.eye(STATES), 0.0, -np.inf)


class _ViterbiPaths:
    """The highest-scoring state paths through each block."""

    def __init__(self, lanes: Lanes):
        emissions = log_emissions(lanes)
        scores = np.log(lanes["transitions"]), emissions - emissions.max(axis=0)
        transitions, emissions = (
            np.round(x / _SCORE_RESOLUTION) * _SCORE_RESOLUTION for x in scores
        )
        self.steps = build_step_matrices(MAX_PLUS, lanes, transitions, emissions)
        self.chain = MatrixChain(MAX_PLUS, self.steps)

    def trace(self, entering: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
        """Backtrack from each final state. Return the state before each row and the path score."""
        scores = self.chain.before(entering)[:, None] + self.steps
        backpointers, stride = scores.argmax(axis=0), 1
        while stride < backpointers.shape[-1]:
            # Pointer jumping: each pass doubles the number of rows a backpointer spans.
            left = backpointers[..., :-stride]
            right = backpointers[..., stride:]
            left[:] = np.take_along_axis(left, right, axis=0)
            stride *= 2
        return backpointers, scores[..., -1].max(axis=0)


def decode_best_path(lanes: Lanes) -> Arrays:
    """Return each row's state on the Viterbi path as `raw_state`."""
    backpointers, scores = _ViterbiPaths(lanes).trace(
        lanes.columns.get("path_entering")
    )
    final_state = (scores.T + lanes.columns.get("path_leaving", 0.0)).argmax(axis=1)
    states = np.column_stack(
        [backpointers[final_state, np.arange(len(lanes)), 1:], final_state]
    )
    return {"raw_state": states.astype(np.int32)}


def summarize(lanes: Lanes) -> Arrays:
    """Summarize each block as one step, with `best_scores` for every entry and exit state pair.

    `tie_ranks` orders the best paths that end in the same state by the tie-breaking rule.
    """
    paths = _ViterbiPaths(lanes)
    traces = np.stack(
        [paths.trace(np.tile(mask, (len(lanes), 1)))[0] for mask in _MAX_PLUS_IDENTITY]
    )
    reversed_traces = traces[..., ::-1].astype(np.int8)
    diffs = reversed_traces[:, None] - reversed_traces
    first_diff = np.take_along_axis(
        diffs, (diffs != 0).argmax(axis=-1, keepdims=True), axis=-1
    )
    ranks = (first_diff[..., 0] > 0).sum(axis=1, dtype=float)
    return {
        "best_scores": paths.chain.product.transpose(2, 0, 1),
        "tie_ranks": ranks.transpose(2, 0, 1),
    }


def link(blocks: Arrays) -> Arrays:
    """Decode the state at each block boundary of a panel from its block summaries."""
    scores, backpointers = np.zeros(STATES), []
    for best_scores, tie_ranks in zip(blocks["best_scores"], blocks["tie_ranks"]):
        totals = (scores - scores.max())[:, None] + best_scores
        scores = totals.max(axis=0)
        backpointers.append(
            np.where(totals == scores, tie_ranks, STATES).argmin(axis=0)
        )
    states = [scores.argmax()]
    for backpointer in reversed(backpointers):
        states.append(backpointer[states[-1]])
    boundary_masks = _MAX_PLUS_IDENTITY[states[::-1]]
    return {"path_entering": boundary_masks[:-1], "path_leaving": boundary_masks[1:]}
