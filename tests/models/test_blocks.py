"""Test blockwise Viterbi and forward-backward against brute-force path enumeration."""

from itertools import pairwise, product

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tests import textbook
from tidemark.models import forward_backward, viterbi
from tidemark.models.lanes import Lanes

PADDED_LENGTH = 8
HYPOTHESIS_SETTINGS = settings(
    max_examples=150, deadline=None, derandomize=True, database=None
)

# Use few distinct probabilities so that ties between paths are common.
LINES = [[0.5, 0.25, 0.25], [0.25, 0.5, 0.25], [0.25, 0.25, 0.5]]


@st.composite
def cases(draw):
    """Generate an HMM, a short sequence with occasional extreme outliers, and block boundaries."""

    def draw_per_state(options):
        return np.array(
            draw(st.lists(st.sampled_from(options), min_size=3, max_size=3))
        )

    model = {
        "start_probs": np.array(
            draw(st.sampled_from([*LINES, [0.0, 0.5, 0.5], [0.0, 0.0, 1.0]]))
        ),
        "transitions": draw_per_state(LINES),
        "means": draw_per_state([[-1.0], [1.0]]),
        "variances": np.ones((3, 1)),
    }
    x = draw(st.lists(st.sampled_from([-1.0, 0.0, 1.0, 900.0]), min_size=1, max_size=6))
    boundaries = draw(st.sets(st.integers(0, len(x))))
    return model, np.array(x)[:, None], sorted(boundaries | {0, len(x)})


def build_blocks(model, x, boundaries, kernel_module):
    """Split `x` into one lane per block, linking multiple blocks with `kernel_module`."""
    blocks = [x[start:end] for start, end in pairwise(boundaries)]
    padded = [
        np.pad(block, ((0, PADDED_LENGTH - len(block)), (0, 0))).T for block in blocks
    ]
    valid = np.arange(PADDED_LENGTH) < np.diff(boundaries)[:, None]
    columns = {name: np.stack([array] * len(blocks)) for name, array in model.items()}
    lanes = Lanes(np.stack(padded), valid, columns | {"block": np.arange(len(blocks))})
    return (
        lanes.updated(kernel_module.link(kernel_module.summarize(lanes)))
        if len(blocks) > 1
        else lanes
    )


def score_all_paths(model, x):
    paths = np.array(list(product(range(3), repeat=len(x))))
    scores = textbook.log(model["start_probs"])[paths[:, 0]]
    scores += np.log(model["transitions"])[paths[:, :-1], paths[:, 1:]].sum(axis=1)
    return paths, scores + textbook.emissions(model, x)[np.arange(len(x)), paths].sum(
        axis=1
    )


@HYPOTHESIS_SETTINGS
@given(cases())
def test_viterbi_backtracking_breaks_ties_by_lowest_state_for_any_block_split(case):
    paths, scores = score_all_paths(*case[:2])
    expected = min(
        paths[scores > scores.max() - 1e-6].tolist(), key=lambda path: path[::-1]
    )
    lanes = build_blocks(*case, viterbi)
    assert (
        viterbi.decode_best_path(lanes)["raw_state"][lanes.valid].tolist() == expected
    )


@HYPOTHESIS_SETTINGS
@given(cases())
def test_posteriors_and_sufficient_statistics_match_brute_force(case):
    paths, scores = score_all_paths(*case[:2])
    weights = textbook.softmax(scores)
    one_hot_states = np.eye(3)[paths]
    probs = np.einsum("p,pts->ts", weights, one_hot_states)
    transition_counts = np.einsum(
        "p,pta,ptb->ab", weights, one_hot_states[:, :-1], one_hot_states[:, 1:]
    )
    lanes = build_blocks(*case, forward_backward)
    x = case[1]
    stats = (
        np.logaddexp.reduce(scores),
        len(x),
        probs[0],
        transition_counts,
        probs.sum(axis=0),
    )
    expected = np.concatenate([*stats, probs.T @ x, probs.T @ x**2], axis=None)

    actual_probs = forward_backward.posteriors(lanes)["probs"][lanes.valid]
    np.testing.assert_allclose(actual_probs, probs, atol=1e-9)
    np.testing.assert_allclose(
        forward_backward.expect(lanes).sum(axis=0), expected, atol=1e-8
    )
