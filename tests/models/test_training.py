"""Test training with synthetic regimes and invariants, since it has no single correct result."""

import numpy as np
import pandas as pd
import pytest

from tests import textbook
from tests.odd_rows import GMM, HMM, make_feature_rows
from tests.support import read_input, collect_sorted_rows, write_inputs
from tidemark.models.lanes import MAX_ABS_VALUE
from tidemark.operators.slices import SLICE_ROWS_SETTING
from tidemark.plans import stored_models, walk_forward
from tidemark.sources.schemas import HMM_FEATURES

# At the minimum slice size, the first panel is too long for one task and the last is not split.
PANEL_SIZES = {1: 1500, 2: 400, 3: 45}
MIN_SLICE_CONF = {SLICE_ROWS_SETTING: 16}


def generate_true_regimes(panel_id):
    size = PANEL_SIZES[panel_id]
    spell_regimes = np.random.default_rng(panel_id).permutation(
        np.arange(size // 15 + 1) % 3
    )
    return (
        np.repeat(spell_regimes, 15)[:size]
        if size > 100
        else np.arange(size) * 3 // size
    )


@pytest.fixture(scope="module")
def planted(tmp_path_factory):
    """Write synthetic inputs whose features have means 2, 0 and -2 in regimes 0, 1 and 2."""
    rng, rows = np.random.default_rng(0), []
    for panel_id, size in PANEL_SIZES.items():
        means = 2.0 - 2 * generate_true_regimes(panel_id)[:, None]
        rows += make_feature_rows(panel_id, rng.normal(means, 0.7, (size, 6)))
    return write_inputs(
        tmp_path_factory.mktemp("planted"),
        regime_features=rows,
        hmm_models=[
            HMM | {"model_id": panel, "panel_id": panel} for panel in PANEL_SIZES
        ],
        gmm_models=[GMM | {"panel_id": panel} for panel in PANEL_SIZES],
    )


def to_sorted_pandas(labelled_df):
    return labelled_df.toPandas().sort_values(
        ["panel_id", "observed_at"], ignore_index=True
    )


def assert_numbered_by_liquidity(rows, regimes, probs):
    np.testing.assert_allclose(probs.sum(axis=1), 1)
    assert textbook.regime_order(rows, regimes) == [0, 1, 2]


def states_to_model(states):
    states = states.sort_values("raw_state")
    column_prefixes = {"transitions": "to_", "means": "mean_", "variances": "variance_"}
    model = {
        name: states.filter(like=prefix).to_numpy()
        for name, prefix in column_prefixes.items()
    }
    return model | {"start_probs": states.start_prob.to_numpy()}


def test_walk_forward_labels_each_month_without_lookahead(spark, planted, tmp_path):
    rows = [
        row for row in read_input(planted, "regime_features") if row["panel_id"] == 2
    ][:140]
    days = pd.date_range("2024-01-01", periods=len(rows))
    rows = [row | {"observed_at": timestamp} for row, timestamp in zip(rows, days)]
    models = [HMM | {"model_id": n, "panel_id": 2, "scales": [n] * 4} for n in (1, 2)]
    input_dir = write_inputs(tmp_path, regime_features=rows, hmm_models=models)
    labelled = to_sorted_pandas(
        walk_forward.regimes_walk_forward(spark, input_dir, None, "month", 60)
    )

    stored_model = textbook.load_valid_hmms(input_dir)[-1]
    x = textbook.scale_features(pd.DataFrame(rows), HMM_FEATURES, stored_model)
    assert list(labelled.observed_at) == list(days[60:])
    assert set(labelled.trained_rows) == {60, 91, 121}
    for n_train, month_rows in labelled.groupby("trained_rows"):
        fit = textbook.smoothed(textbook.baum_welch(stored_model, x[:n_train]))
        order = np.argsort(-fit["means"][:, :2].sum(axis=1), kind="stable")
        expected = textbook.forward_backward(fit, x[: n_train + len(month_rows)])[1][
            n_train:, order
        ]
        np.testing.assert_allclose(
            month_rows.filter(like="p_regime_"), expected, atol=1e-6
        )
        assert list(month_rows.regime) == list(expected.argmax(axis=1))
        assert set(month_rows.trained_before) == {days[n_train].date()}


def test_scoring_clips_scaled_values_to_max_abs_value(spark, tmp_path):
    magnitudes = {1: MAX_ABS_VALUE / 10, 2: MAX_ABS_VALUE, 3: 1e300}
    rows = [
        make_feature_rows(panel, np.full((1, 6), value))[0]
        for panel, value in magnitudes.items()
    ]
    unscaled_model = HMM | {"centers": [0] * 4, "scales": [1] * 4}
    models = [
        unscaled_model | {"model_id": panel, "panel_id": panel} for panel in magnitudes
    ]
    input_dir = write_inputs(tmp_path, regime_features=rows, hmm_models=models)
    scores_df = stored_models.hmm_score(spark, input_dir)
    below_limit, at_limit, above_limit = (
        score
        for _, score in collect_sorted_rows(scores_df, "panel_id", "log_likelihood")
    )
    assert -np.inf < above_limit == at_limit == pytest.approx(100 * below_limit)
