import numpy as np
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    values_by_doc_id,
    create_documents_df,
    documents_from_texts,
    generate_text,
    with_conflicting_columns,
)
from tidemark.llm import suffix_automaton
from tidemark.llm.language_id import (
    identify_languages,
    build_reference_text,
    select_candidate_snippets,
    train_language_models,
)

LANGUAGES = ("de", "en", "ru")
LABELLED_ROWS = [
    (n, generate_text(n, 80, LANGUAGES[n % 3]), LANGUAGES[n % 3])
    for n in range(100, 400)
]
TRAINING_LIMITS = {"sample_texts": 20, "reference_bytes": 6000}


@pytest.fixture(scope="module")
def models(spark):
    invalid_rows = [(1, None, "xx"), (2, "123", "xx"), (3, generate_text(3, 50), None)]
    training_df = with_conflicting_columns(
        create_documents_df(spark, LABELLED_ROWS + invalid_rows)
    )
    return train_language_models(training_df, **TRAINING_LIMITS)


@settings(deadline=None, max_examples=300)
@given(
    st.text("abc", min_size=1, max_size=40),
    st.lists(
        st.text("abcd", max_size=60)
        | st.text("ab", max_size=3).map(lambda unit: unit * 25)
    ),
    st.integers(1, 16),
)
def test_phrase_counts_match_brute_force_for_any_lane_size(
    reference, texts, lane_bytes
):
    lanes = suffix_automaton.Lanes([text.encode() for text in texts], lane_bytes)
    counts = lanes.count_phrases(suffix_automaton.build_automaton(reference.encode()))
    expected = [
        brute_force.count_greedy_phrases(text.encode(), reference.encode())
        for text in texts
    ]
    assert list(counts) == expected


def test_identifies_held_out_texts_and_scores_longer_texts_higher(spark, models):
    rows = [
        (n, generate_text(n, 5 + n, LANGUAGES[n % 3]).title(), "wrong")
        for n in range(90)
    ]
    predictions_df = identify_languages(create_documents_df(spark, rows), models)
    assert values_by_doc_id(predictions_df, "lang_pred") == {
        n: LANGUAGES[n % 3] for n in range(90)
    }
    scores = values_by_doc_id(predictions_df, "score")
    assert 1 / 3 < scores[0] < scores[87] <= 1


def test_prediction_uses_full_text_not_just_prefix(spark, models):
    text = f"{generate_text(1, 20_000, 'de')} {generate_text(2, 200_000, 'en')}"
    assert values_by_doc_id(
        identify_languages(documents_from_texts(spark, [text]), models), "lang_pred"
    ) == {0: "en"}


def test_models_are_bounded_and_independent_of_duplicates_and_partitioning(
    spark, models
):
    duplicated_df = create_documents_df(
        spark, LABELLED_ROWS[::-1] + LABELLED_ROWS[:1] * 200, partitions=7
    )
    retrained_models = train_language_models(duplicated_df, **TRAINING_LIMITS)
    assert [(model.language, model.reference_bytes) for model in models] == [
        (language, 6000) for language in LANGUAGES
    ]
    assert all(
        np.array_equal(a.transitions, b.transitions)
        for a, b in zip(models, retrained_models)
    )


@pytest.mark.parametrize("size", [1, 500, 6000, 10**6])
def test_bounded_candidates_produce_same_reference_as_full_texts(size):
    texts = [
        generate_text(n, num_words).encode()
        for n, num_words in enumerate([0, 5, 90, 90, 60_000])
    ]
    texts += [texts[2], b"x" * 100_000]
    candidate_lists = [select_candidate_snippets(text, size) for text in texts]
    assert all(
        sum(map(len, candidates)) < 2 * size + 300 for candidates in candidate_lists
    )

    word_lists = [text.split() for text in texts]
    snippets = {
        b" " + b" ".join(words[i : i + 32])
        for words in word_lists
        for i in range(0, len(words), 32)
    }
    expected = b"".join(sorted(snippets, key=xxhash.xxh3_128_digest))[: size - 1] + b" "
    assert build_reference_text(sum(candidate_lists, []), size) == expected


def test_texts_without_letters_are_undetermined(spark, models):
    docs = with_conflicting_columns(
        create_documents_df(spark, [*EDGE_CASE_ROWS, (20, "12 + 3 \u0301 👩")])
    )
    rows = identify_languages(docs, models).collect()
    assert len(rows) == len(EDGE_CASE_ROWS) + 1 and all(
        0 <= row.score <= 1 for row in rows
    )
    undetermined = {(row.doc_id, row.score) for row in rows if row.lang_pred == "und"}
    assert undetermined == {(1, 0), (2, 0), (3, 0), (20, 0)}


def test_ties_resolve_to_first_language(spark, models):
    (row,) = identify_languages(
        documents_from_texts(spark, ["漢字"]), models[:2]
    ).collect()
    assert (row.lang_pred, row.score) == ("de", 0.5)


def test_empty_inputs_produce_no_models_or_rows(spark, models):
    assert train_language_models(documents_from_texts(spark, [])) == []
    assert values_by_doc_id(
        identify_languages(documents_from_texts(spark, ["text"]), []), "lang_pred"
    ) == {0: "und"}
    assert identify_languages(documents_from_texts(spark, []), models).collect() == []
