"""Test the jobs that apply stored models against the textbook reference implementations.

The slice size is tiny, so short panels fit in one block and the rest are split into many.
"""

from itertools import groupby

import numpy as np
import pandas as pd
import pytest

from tests import textbook
from tests.support import settings
from tidemark.models.regimes import REGIME_LABELS
from tidemark.operators.slices import SLICE_ROWS_SETTING
from tidemark.plans import stored_models
from tidemark.sources.schemas import GMM_FEATURES, HMM_FEATURES

ROW_KEY_COLUMNS = ["panel_id", "observed_at"]


@pytest.fixture(scope="module", autouse=True)
def tiny_slices(spark):
    with settings(spark, {SLICE_ROWS_SETTING: 32}):
        yield


def to_indexed_columns(prefix, values):
    return {f"{prefix}{index}": value for index, value in enumerate(values)}


def assert_frame_matches(actual, expected, sort_key, tolerance=1e-9):
    """Assert that the rows match within tolerance, ignoring extra columns in `expected`."""
    actual = actual.toPandas().sort_values(sort_key, ignore_index=True)
    expected = pd.DataFrame(expected).sort_values(sort_key, ignore_index=True)[
        actual.columns
    ]
    assert len(actual)
    pd.testing.assert_frame_equal(
        actual, expected, check_dtype=False, rtol=1e-12, atol=tolerance
    )


def pair_models_with_panels(models, panels):
    return [
        (model, panels[model["panel_id"]])
        for model in models
        if model["panel_id"] in panels
    ]


@pytest.fixture(scope="module")
def scored(inputs):
    pairs = pair_models_with_panels(
        textbook.load_valid_hmms(inputs), textbook.load_panels(inputs, HMM_FEATURES)
    )
    results = []
    for model, rows in pairs:
        x = textbook.scale_features(rows, HMM_FEATURES, model)
        log_likelihood, *_ = textbook.forward_backward(model, x)
        results.append(
            model
            | {"rows": rows, "n_rows": len(rows), "log_likelihood": log_likelihood}
        )
    return results


@pytest.fixture(scope="module")
def winners(scored):
    """Return each panel's best model with its labelled `rows` and its states in regime `order`."""
    ranked = sorted(
        scored, key=lambda m: (m["panel_id"], -m["log_likelihood"], m["model_id"])
    )
    results = []
    for _, (model, *other_models) in groupby(
        ranked, key=lambda model: model["panel_id"]
    ):
        x = textbook.scale_features(model["rows"], HMM_FEATURES, model)
        path = textbook.viterbi(model, x)
        _, filtered_probs, smoothed_probs, _ = textbook.forward_backward(model, x)
        order = textbook.regime_order(model["rows"], path)
        rows = model["rows"].assign(
            model_id=model["model_id"],
            raw_state=path,
            regime=np.argsort(order)[path],
            regime_at_the_time=np.argsort(order)[filtered_probs.argmax(axis=1)],
            recency=np.arange(len(x), 0, -1),
            **to_indexed_columns("p_state_", smoothed_probs.T),
            **to_indexed_columns("p_so_far_", filtered_probs.T),
            **to_indexed_columns("p_regime_", smoothed_probs.T[order]),
        )
        results.append(
            model
            | {"rows": rows, "order": order, "n_candidates": 1 + len(other_models)}
        )
    return results


@pytest.fixture(scope="module")
def hmm_rows(winners):
    return pd.concat(model["rows"] for model in winners)


@pytest.fixture(scope="module")
def gmm_rows(inputs):
    pairs = pair_models_with_panels(
        textbook.load_valid_gmms(inputs), textbook.load_panels(inputs, GMM_FEATURES)
    )
    frames = []
    for model, rows in pairs:
        scores = textbook.mixture_scores(
            model, textbook.scale_features(rows, GMM_FEATURES, model)
        )
        component = scores.argmax(axis=1)
        regime = np.argsort(textbook.regime_order(rows, component))[component]
        probs = to_indexed_columns("p_component_", textbook.softmax(scores).T)
        frames.append(rows.assign(component=component, regime=regime, **probs))
    return pd.concat(frames)


def compute_row_shares(rows, *group_columns):
    counts = (
        rows.groupby(["panel_id", *group_columns]).size().rename("n_rows").reset_index()
    )
    return counts.assign(
        share=counts.n_rows / counts.groupby("panel_id").n_rows.transform("sum")
    )


def test_hmm_scores_match_reference(spark, inputs, scored):
    assert_frame_matches(stored_models.hmm_score(spark, inputs), scored, "model_id")


def test_best_model_breaks_ties_by_lowest_id(spark, inputs, winners):
    assert_frame_matches(
        stored_models.hmm_best_model(spark, inputs), winners, "panel_id"
    )


@pytest.mark.parametrize(
    "job",
    [
        stored_models.hmm_decode,
        stored_models.hmm_posteriors,
        stored_models.hmm_label_regimes,
    ],
)
def test_hmm_row_labels_match_reference(spark, inputs, hmm_rows, job):
    assert_frame_matches(job(spark, inputs), hmm_rows, ROW_KEY_COLUMNS)


def test_labels_are_the_same_when_no_panel_is_split(spark, inputs, hmm_rows):
    with settings(spark, {SLICE_ROWS_SETTING: 10**6}):
        assert_frame_matches(
            stored_models.hmm_label_regimes(spark, inputs), hmm_rows, ROW_KEY_COLUMNS
        )


def test_latest_regimes_match_reference(spark, inputs, hmm_rows):
    assert_frame_matches(
        stored_models.latest_regimes(spark, inputs),
        hmm_rows.query("recency <= 12"),
        ROW_KEY_COLUMNS,
    )


def test_state_ranking_includes_unvisited_states(spark, inputs, winners):
    expected = []
    for model in winners:
        for regime, state in enumerate(model["order"]):
            state_rows = model["rows"].query(f"raw_state == {state}")
            summary = {
                "n_rows": len(state_rows),
                "score": (state_rows.netliq_z252 + state_rows.gcb_z252).mean(),
            }
            expected.append(model | summary | {"raw_state": state, "regime": regime})
    assert any(state["n_rows"] == 0 for state in expected)
    assert_frame_matches(
        stored_models.hmm_rank_states(spark, inputs), expected, ["panel_id", "regime"]
    )


def test_transition_matrix_rows_and_columns_are_in_regime_order(
    spark, inputs, winners, tmp_path
):
    to_columns = [f"to_{label}" for label in REGIME_LABELS]
    expected = [
        model
        | {"from_regime": f"from_{label}"}
        | dict(zip(to_columns, probs[model["order"]]))
        for model in winners
        for label, probs in zip(REGIME_LABELS, model["transitions"][model["order"]])
    ]
    matrices_df = stored_models.hmm_transition_matrix(spark, inputs, str(tmp_path))
    assert_frame_matches(matrices_df, expected, ["panel_id", "from_regime"])
    exported = pd.concat(
        map(pd.read_csv, tmp_path.glob("models/hmm_transitions_csv/*.csv"))
    )
    assert list(exported.from_regime) == [row["from_regime"] for row in expected]


def test_regime_spells_match_reference(spark, inputs, hmm_rows):
    is_spell_start = hmm_rows.regime != hmm_rows.groupby("panel_id").regime.shift()
    spells = (
        hmm_rows.assign(spell_no=is_spell_start.groupby(hmm_rows.panel_id).cumsum())
        .groupby(["panel_id", "spell_no", "regime"], as_index=False)
        .observed_at.agg(started_at="min", ended_at="max", n_rows="size")
    )
    spells["next_regime"] = spells.groupby("panel_id").regime.shift(-1)
    assert_frame_matches(
        stored_models.regime_spells(spark, inputs), spells, ["panel_id", "spell_no"]
    )


def test_gmm_predictions_match_reference(spark, inputs, gmm_rows):
    assert_frame_matches(
        stored_models.gmm_predict(spark, inputs), gmm_rows, ROW_KEY_COLUMNS
    )


def test_regime_counts_match_reference(spark, inputs, gmm_rows, hmm_rows):
    rows = pd.concat(
        [gmm_rows.assign(model_kind="gmm"), hmm_rows.assign(model_kind="hmm")]
    )
    key = ["panel_id", "model_kind", "regime"]
    assert_frame_matches(
        stored_models.regime_counts(spark, inputs),
        compute_row_shares(rows, *key[1:]),
        key,
    )


def test_agreement_between_gmm_and_hmm_regimes(spark, inputs, gmm_rows, hmm_rows):
    joined = gmm_rows.merge(hmm_rows, on=ROW_KEY_COLUMNS).eval(
        "gmm_regime = regime_x\nhmm_regime = regime_y"
    )
    key = ["panel_id", "gmm_regime", "hmm_regime"]
    assert_frame_matches(
        stored_models.regime_agreement(spark, inputs),
        compute_row_shares(joined, *key[1:]),
        key,
    )


def test_agreement_between_filtered_and_viterbi_regimes(spark, inputs, hmm_rows):
    key = ["panel_id", "regime", "regime_at_the_time"]
    assert_frame_matches(
        stored_models.regime_hindsight(spark, inputs),
        compute_row_shares(hmm_rows, *key[1:]),
        key,
    )


def test_gmm_refit_matches_reference(spark, inputs):
    pairs = pair_models_with_panels(
        textbook.load_valid_gmms(inputs), textbook.load_panels(inputs, GMM_FEATURES, 3)
    )
    expected = []
    for model, rows in pairs:
        fit, n_iterations = textbook.fit_mixture(
            model, textbook.scale_features(rows, GMM_FEATURES, model)
        )
        expected += [
            {
                "panel_id": fit["panel_id"],
                "component": k,
                "feature_no": j,
                "rounds": n_iterations,
            }
            | {"weight": fit["weights"][k], "mean": fit["means"][k, j]}
            | to_indexed_columns("cov_", fit["covariances"][k, j])
            for k, j in np.ndindex(3, 6)
        ]
    key = ["panel_id", "component", "feature_no"]
    assert_frame_matches(
        stored_models.gmm_refit(spark, inputs), expected, key, tolerance=1e-7
    )


def test_hmm_refit_matches_reference(spark, inputs):
    pairs = pair_models_with_panels(
        textbook.load_valid_hmms(inputs), textbook.load_panels(inputs, HMM_FEATURES, 3)
    )
    expected = []
    for model, rows in pairs:
        x = textbook.scale_features(rows, HMM_FEATURES, model)
        fit = textbook.smoothed(textbook.baum_welch(model, x))
        fit["log_likelihood"] = textbook.forward_backward(fit, x)[0]
        expected += [
            fit
            | {"raw_state": state, "start_prob": fit["start_probs"][state]}
            | to_indexed_columns("to_", fit["transitions"][state])
            | to_indexed_columns("mean_", fit["means"][state])
            | to_indexed_columns("variance_", fit["variances"][state])
            for state in range(3)
        ]
    key = ["model_id", "raw_state"]
    assert_frame_matches(
        stored_models.hmm_refit(spark, inputs), expected, key, tolerance=1e-6
    )
