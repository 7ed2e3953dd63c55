"""Tests for PII detection and masking. All addresses and numbers are synthetic."""

import time

import pytest
from hypothesis import given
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
from tests.support import collect_sorted_rows
from tidemark.llm.deobfuscation import AsciiFoldingTable
from tidemark.llm.personal_data import (
    find_personal_data,
    mask_personal_data,
    mask_spans,
    find_pii_spans,
)

FRAGMENTS = [
    *"a.@-+ ()9",
    "x@y.z",
    "1.2.3.4",
    "256",
    "000",
    "4111 1111 1111 1111",
    "+1 555 010022",
]
OBFUSCATIONS = [" at ", " dot ", "[.]", "(at)", "one", " five", "plus", *"O\u200bßа４ﬁ"]
OBFUSCATIONS += [" arroba ", " point ", "un ", " fünf", "double ", "oh-", "İ"]


def detect_spans(text):
    return find_pii_spans(text, AsciiFoldingTable())


@given(st.lists(st.sampled_from(FRAGMENTS + OBFUSCATIONS), max_size=25).map("".join))
def test_plain_spans_match_brute_force_and_all_spans_are_in_bounds(text):
    spans = detect_spans(text)
    assert [
        span[:3] for span in spans if not span.disguised
    ] == brute_force.find_plain_pii(text)
    assert all(0 <= span.start < span.end <= len(text) for span in spans)


@pytest.mark.parametrize(
    ("kind", "written"),
    [
        ("email", "jane [at] example [dot] org"),
        ("email", "jane(AT)example(.)org"),
        ("email", "jane dot doe at mail dot example dot org"),
        ("email", "jane.doe at example.org"),
        ("email", "jane AT example.org"),
        ("email", "jane_at_example_dot_org"),
        ("email", "jаnе＠ехаmрlе.оrg"),
        ("email", "weiß\u200b@\u200bexam\u00adple.org"),
        ("email", "jane&#64;example . org"),
        ("ip", "l92.O.2.44"),
        ("card", "4l11 1111 I111 111l"),
        ("ip", "192[.]0[.]2[.]44"),
        ("ip", "one nine two dot zero dot two dot 4 four"),
        ("ip", "１９２．０．２．４４"),
        ("card", "four one one one 1111 1111 one-one-one-one"),
        ("card", "٤١١١ ١١١١ ١١١١ ١١١١"),
        ("phone", "plus one five five five zero one zero zero one Two THREE"),
        ("phone", "+1\u00a0555–010–0123"),
        ("email", "juana arroba example punto org"),
        ("email", "jeanne (arobase) example point org"),
        ("email", "johanna ät example Punkt org"),
        ("email", "jane&#x40;example&#x2E;org"),
        ("ip", "un neuf deux point zéro point deux point un"),
        ("card", "cuatro uno uno uno 1111 1111 111 uno"),
        ("card", "four triple one 1111 1111 double-one 11"),
        ("phone", "plus eins fünf fünf fuenf null eins null null eins zwo drei"),
        ("phone", "más uno 555 010 cero uno dos tres"),
        ("phone", "+un 555 oh 1 double oh 123"),
    ],
)
def test_detects_obfuscated_pii_at_original_offsets(kind, written):
    prefix = "𝒳 ﬁrst\u200b Straße, two cats; write: "
    spans = [
        span[:3]
        for span in detect_spans(f"{prefix}{written}, thanks")
        if span.disguised
    ]
    assert spans == [(kind, len(prefix), len(prefix) + len(written))]


@pytest.mark.parametrize(
    "text",
    [
        "Look at example.org, or meet us at noon. Someone has one or two dots.",
        "Version 1.2.3, host 300.1.2.3, number 4111 1111 1111 1112, call +1 555.",
        "Look at the dot on the map. Water at boiling point is hot, at some point in time.",
        generate_text(1, 5000, "de"),
        generate_text(2, 5000, "ru"),
    ],
    ids=["words", "failed checks", "nouns", "accents", "cyrillic"],
)
def test_no_false_positives_in_ordinary_text(text):
    assert detect_spans(text) == []


@pytest.mark.parametrize(
    "unit", [*"a1O\u200b", "1.", "+1 ", "a@", " at ", "one ", "a.b ", "un 1 "]
)
def test_detection_runs_in_linear_time_on_adversarial_input(unit):
    start_time = time.process_time()
    detect_spans(unit * 200_000 + "@")
    assert time.process_time() - start_time < 10


def test_span_excludes_preceding_article():
    text = "voici un 10.0.2.1 libre"
    assert mask_spans(text, detect_spans(text)) == "voici un [IP] libre"


def test_overlapping_spans_merge_into_one_placeholder():
    text = "to zoé.b@example.org now"
    assert (
        len(detect_spans(text)) == 2
        and mask_spans(text, detect_spans(text)) == "to [EMAIL] now"
    )


def test_preserves_edge_case_rows_and_masks_pii_at_end_of_long_text(spark):
    long_text = generate_text(3, 400_000)
    docs = with_conflicting_columns(
        create_documents_df(spark, [*EDGE_CASE_ROWS, (20, f"{long_text} 192.0.2.1")])
    )
    spans_by_id = {
        doc_id: spans
        for doc_id, spans in values_by_doc_id(find_personal_data(docs), "spans").items()
        if spans
    }
    assert spans_by_id == {20: [("ip", len(long_text) + 1, len(long_text) + 10, False)]}
    masked_df = mask_personal_data(docs)
    expected_df = create_documents_df(
        spark, [*EDGE_CASE_ROWS, (20, f"{long_text} [IP]")]
    )
    assert masked_df.columns == docs.columns
    assert collect_sorted_rows(masked_df, *expected_df.columns) == collect_sorted_rows(
        expected_df
    )


def test_handles_invalid_utf8_and_empty_input(spark):
    invalid_utf8_df = spark.sql(
        "select 1 as doc_id, cast(x'ff20614062622e63' as string) as text"
    )
    assert values_by_doc_id(mask_personal_data(invalid_utf8_df), "text") == {
        1: "� [EMAIL]"
    }
    assert find_personal_data(documents_from_texts(spark, [])).collect() == []
