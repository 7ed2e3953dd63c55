import os
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    documents_from_texts,
    generate_text,
    with_conflicting_columns,
)
from tidemark.llm import bwt, repeats
from tidemark.llm.repeats import remove_duplicate_substrings

SHARD_STRATEGY = st.lists(
    st.lists(st.sampled_from([1, 2, 512]), max_size=50), min_size=1, max_size=12
)


@settings(deadline=None, max_examples=300)
@given(st.lists(SHARD_STRATEGY, min_size=1, max_size=3), st.integers(1, 14))
def test_bwt_merge_order_and_lcp_match_naive_suffix_sort(shards, depth):
    texts = [
        np.array([s for string in shard for s in (*string, 0)], np.uint16)
        for shard in shards
    ]
    interleave, lcp = bwt.merge(
        [bwt.Shard(bwt.transform(text)) for text in texts], depth
    )
    suffixes = sorted(
        (string[start : start + depth], shard_id)
        for shard_id, shard in enumerate(shards)
        for string in shard
        for start in range(len(string) + 1)
    )
    assert list(interleave) == [shard_id for _, shard_id in suffixes]
    expected_lcp = [
        len(os.path.commonprefix([a, b]))
        for (a, _), (b, _) in zip(suffixes, suffixes[1:])
    ]
    assert list(lcp) == [0, *expected_lcp]


def assert_matches_brute_force(docs_df, min_length, **size_options):
    rows = remove_duplicate_substrings(docs_df, min_length, **size_options).collect()
    assert len(rows) == docs_df.count()
    for row, spans in zip(
        rows, brute_force.repeated_spans([row.text for row in rows], min_length)
    ):
        assert row.removed_spans == spans
        expected_bytes = bytearray((row.text or "").encode())
        for start, end in reversed(spans):
            del expected_bytes[start:end]
        assert row.kept_bytes == expected_bytes
    return {row.doc_id: row.removed_spans for row in rows}


def test_duplicate_spans_are_byte_exact_and_respect_document_boundaries(spark):
    below_threshold = generate_text(1, 99)[:399]
    at_threshold = generate_text(2, 99)[:400]
    split_text = generate_text(3, 199)[:600]
    texts = [
        f"1{below_threshold}2",
        f"3{below_threshold}4",
        f"5{at_threshold}6",
        f"7é{at_threshold}",
        split_text[:300],
    ]
    texts += [
        split_text[300:],
        split_text,
        f"é{generate_text(4, 99)}é",
        f"ĩ{generate_text(4, 99)}è",
        "ab" * 201,
        "c" * 400,
    ]
    spans = assert_matches_brute_force(documents_from_texts(spark, texts, 1), 400)
    assert [doc_id for doc_id in sorted(spans) if spans[doc_id]] == [2, 3, 7, 8, 9]


@pytest.mark.parametrize(("length", "shards"), [(2, 1), (14, 3)])
def test_dense_repeats_in_a_small_alphabet(spark, length, shards):
    rng = random.Random(length)
    texts = ["".join(rng.choices("ab", k=rng.randint(0, 150))) for _ in range(60)]
    assert_matches_brute_force(
        documents_from_texts(spark, texts), length, bucket_symbols=4000, shards=shards
    )


def test_skewed_bucket_from_frequent_passage_is_split_by_context(spark, monkeypatch):
    passage = generate_text(1, 90)
    slack_values = []
    original_narrowed = repeats.narrowed

    def spy_narrowed(segments, slack):
        slack_values.append(slack)
        return original_narrowed(segments, slack)

    monkeypatch.setattr(repeats, "narrowed", spy_narrowed)
    endings = [generate_text(200 + n % 50, 9) for n in range(120)]
    texts = [
        f"{generate_text(n + 2, 40)} {passage[n % 7 :]} {end}{n}"
        for n, end in enumerate(endings)
    ]
    assert_matches_brute_force(
        documents_from_texts(spark, texts), 400, bucket_symbols=300
    )
    assert slack_values == [255, 15]


def test_edge_case_rows_match_brute_force(spark):
    repeated_suffix_row = (20, EDGE_CASE_ROWS[3][1][-500:])
    docs_df = with_conflicting_columns(
        create_documents_df(spark, [*EDGE_CASE_ROWS, repeated_suffix_row])
    )
    spans = assert_matches_brute_force(docs_df, 400)
    assert {doc_id for doc_id, doc_spans in spans.items() if doc_spans} == {
        4,
        5,
        10,
        12,
        13,
        20,
    }


def test_empty_input_returns_no_rows(spark):
    assert remove_duplicate_substrings(documents_from_texts(spark, [])).collect() == []
