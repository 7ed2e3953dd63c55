import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    values_by_doc_id,
    create_documents_df,
    documents_from_texts,
    generate_text,
    with_conflicting_columns,
)
from tidemark.llm import classifier
from tidemark.llm.boosting import BoostingSettings, fit_forest
from tidemark.llm.classifier import score_quality, train_quality_classifier
from tidemark.llm.text_statistics import PROFILE_FEATURES, profile_text

LABELS_SCHEMA = "doc_id long, quality int"


def generate_sample_text(seed):
    """Generate prose for even seeds and one of three kinds of junk text for odd seeds."""
    text = generate_text(seed, 40 + seed % 90)
    junk_variants = (
        text.upper(),
        text.replace(" ", " | "),
        " ".join(text.split()[:5] * 15),
    )
    return junk_variants[seed % 3] if seed % 2 else text


def test_forest_generalizes_feature_interaction_to_held_out_rows():
    rows = np.random.default_rng(0).normal(size=(6000, 5))
    labels = ((rows[:, 0] > 0.3) ^ (rows[:, 3] > -0.2)).astype(float)
    forest = fit_forest(rows[:4000], labels[:4000])
    assert ((forest.probabilities(rows[4000:]) > 0.5) == labels[4000:]).mean() > 0.98


def test_vectorized_predictions_match_tree_traversal():
    rows = np.random.default_rng(1).integers(0, 6, (400, 4)).astype(float)
    forest = fit_forest(
        rows, (rows.sum(1) % 3 == 0) * 1.0, BoostingSettings(trees=7, depth=3)
    )
    for row, probability in zip(rows, forest.probabilities(rows)):
        margin = forest.bias
        for features, thresholds, leaves in zip(
            forest.features, forest.thresholds, forest.leaves
        ):
            node = 0
            while node < len(features):
                node = 2 * node + (2 if row[features[node]] > thresholds[node] else 1)
            margin += leaves[node - len(features)]
        assert probability == pytest.approx(1 / (1 + np.exp(-margin)))


def test_stump_uses_best_split_and_newton_step():
    rows = np.column_stack([np.zeros(20), np.arange(20)])
    forest = fit_forest(
        rows, (rows[:, 1] >= 10) * 1.0, BoostingSettings(trees=1, depth=1)
    )
    assert (forest.features.item(), forest.thresholds.item()) == (1, 9.5)
    np.testing.assert_allclose(forest.leaves, [[-0.1 * 5 / 7.5, 0.1 * 5 / 7.5]])


def test_profile_text_computes_expected_features():
    features = dict(
        zip(PROFILE_FEATURES, profile_text(b"No no no!\nNo no no!\n\n42"), strict=True)
    )
    assert (
        features["words"],
        features["distinct_words"],
        features["words_in_repeats"],
    ) == (7, 4 / 7, 6 / 7)
    assert (features["duplicate_lines"], features["digits"]) == (1 / 3, 2 / 23)
    assert not any(profile_text(b""))


def test_training_on_bounded_sample_generalizes_to_held_out_documents(
    spark, monkeypatch
):
    training_sets = []

    def fit_forest_spy(rows, *args):
        training_sets.append(rows)
        return fit_forest(rows, *args)

    monkeypatch.setattr(classifier, "fit_forest", fit_forest_spy)
    docs = documents_from_texts(
        spark, [generate_sample_text(seed) for seed in range(700)]
    )
    labels_df = spark.createDataFrame(
        [(n, 1 - n % 2) for n in range(500)], LABELS_SCHEMA
    )
    forest = train_quality_classifier(docs, labels_df, sample_labels=120)
    train_quality_classifier(
        docs.repartition(5), labels_df.union(labels_df), sample_labels=120
    )
    assert len(training_sets[0]) == 120 and np.array_equal(*training_sets)
    scores = values_by_doc_id(score_quality(docs, forest), "score")
    assert np.mean([(scores[n] > 0.5) == (n % 2 == 0) for n in range(500, 700)]) >= 0.97


def test_edge_case_rows_and_labels_produce_valid_scores(spark):
    docs = with_conflicting_columns(create_documents_df(spark, EDGE_CASE_ROWS))
    edge_case_labels = [
        (1, 0),
        (4, 1),
        (5, 1),
        (5, 0),
        (6, 1),
        (None, 1),
        (10, None),
        (11, 7),
        (999, 0),
    ]
    labels_df = with_conflicting_columns(
        spark.createDataFrame(edge_case_labels, LABELS_SCHEMA)
    )
    forest = train_quality_classifier(docs, labels_df)
    scores = [row.score for row in score_quality(docs, forest).collect()]
    assert len(scores) == len(EDGE_CASE_ROWS) and all(
        0.5 < score < 0.61 for score in scores
    )


def test_score_defaults_to_one_half_without_labels(spark):
    forest = train_quality_classifier(
        documents_from_texts(spark, []), spark.createDataFrame([], LABELS_SCHEMA)
    )
    assert values_by_doc_id(
        score_quality(documents_from_texts(spark, ["a", None]), forest), "score"
    ) == {0: 0.5, 1: 0.5}
    assert score_quality(documents_from_texts(spark, []), forest).collect() == []
