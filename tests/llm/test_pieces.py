from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    values_by_doc_id,
    create_documents_df,
    documents_from_texts,
    generate_text,
    with_conflicting_columns,
)
from tidemark.llm.lattice import PieceModel
from tidemark.llm.pieces import decode_pieces, sample_pieces
from tidemark.llm.vocabularies import SENTENCE_PIECE_FILE, read_vocabulary_file


@pytest.fixture(scope="module")
def model():
    return PieceModel()


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(
        model_proto=read_vocabulary_file(None, SENTENCE_PIECE_FILE)
    )


@pytest.mark.parametrize(
    ("text", "alpha"), [("there", 0), ("inner", 0.1), ("to été", 0.25)]
)
def test_segmentations_are_sampled_in_proportion_to_weight(model, text, alpha):
    n_samples = 40_000
    piece_to_id = {piece: id_ for id_, piece in model.pieces.items()}
    ids, offsets = model.sample(
        [text.encode()] * n_samples, np.arange(n_samples), alpha
    )
    path_counts = Counter(
        tuple(ids[a:b].tolist()) for a, b in zip(offsets, offsets[1:])
    )
    paths = list(brute_force.segmentations(f" {text}".encode(), piece_to_id))
    weights = np.exp(
        [alpha * model.log_probabilities[list(path)].sum() for path in paths]
    )
    assert len(paths) > 10 and path_counts.keys() <= set(paths)
    frequencies = [path_counts[path] / n_samples for path in paths]
    np.testing.assert_allclose(frequencies, weights / weights.sum(), atol=0.008)


@settings(deadline=None)
@given(st.lists(st.text() | st.text(" ▁\n\r\x00aé漢𝒳"), max_size=5))
def test_any_text_round_trips_through_model_and_sentencepiece(model, library, texts):
    encoded = [text.encode() for text in texts]
    ids, offsets = model.sample(encoded, np.arange(len(texts)), 0.2)
    assert model.spell(ids, offsets) == encoded
    assert [
        library.decode(ids[a:b].tolist()) for a, b in zip(offsets, offsets[1:])
    ] == texts


@pytest.mark.parametrize("unit", ["a", " ", "é", "на", "漢", "𝒳"])
def test_long_text_without_word_boundaries_round_trips(model, unit):
    texts = [(unit * 50_000).encode()]
    assert model.spell(*model.sample(texts, np.arange(1), 0.5)) == texts


@pytest.mark.parametrize("at_once", [1, 300, 5000])
def test_chunked_sampling_matches_single_lattice(model, at_once):
    texts = [
        text.encode()
        for text in (
            generate_text(1, 900, "de"),
            "",
            "漢" * 400,
            generate_text(2, 50, "ru"),
        )
    ]
    unchunked = model.sample(texts, np.arange(4), 0.3)
    chunked = model.sample(texts, np.arange(4), 0.3, at_once)
    assert all(map(np.array_equal, unchunked, chunked))


def test_sample_depends_on_key_and_seed_but_not_on_other_rows(spark, model):
    texts = [generate_text(n // 2, 300) for n in range(20)]
    full = values_by_doc_id(
        sample_pieces(documents_from_texts(spark, texts, 1), model), "piece_ids"
    )
    subset = values_by_doc_id(
        sample_pieces(documents_from_texts(spark, texts[:7], 5), model), "piece_ids"
    )
    reseeded = values_by_doc_id(
        sample_pieces(documents_from_texts(spark, texts[:1]), model, seed=1),
        "piece_ids",
    )
    assert subset.items() <= full.items()
    assert full[1] != full[0] != reseeded[0]


def test_edge_case_rows_round_trip_losslessly(spark, model):
    encoded_df = sample_pieces(
        with_conflicting_columns(create_documents_df(spark, EDGE_CASE_ROWS)), model
    )
    rows = decode_pieces(encoded_df, model, text_column="decoded").collect()
    assert len(rows) == len(EDGE_CASE_ROWS)
    for row in rows:
        assert row.lossless and row.decoded == (row.text or "")
        assert row.n_pieces == len(row.piece_ids) and bool(row.piece_ids) == bool(
            row.text
        )
    assert len({tuple(row.piece_ids) for row in rows if row.doc_id == 5}) == 1


def test_handles_invalid_ids_and_empty_input(spark, model, library):
    with_control_ids = [1, *library.encode("so be it"), 2]
    invalid_ids = [None, -5, 10**6]
    id_lists = [None, [], with_control_ids, invalid_ids, [model.byte_ids.item(255)]]
    encoded_df = spark.createDataFrame(
        enumerate(id_lists), "doc_id int, piece_ids array<int>"
    )
    decoded = values_by_doc_id(decode_pieces(encoded_df, model), "text")
    assert decoded == dict(enumerate(["", "", "so be it", "���", "�"]))
    assert sample_pieces(documents_from_texts(spark, []), model).collect() == []
