import math
import random
from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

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
from tidemark.llm.fertility import (
    COUNT_COLUMNS,
    METRIC_LIMITS,
    drop_low_quality,
    fit_bands,
    evaluate_quality,
    measure_fertility,
)
from tidemark.llm.text_statistics import detect_dominant_script
from tidemark.llm.vocabularies import (
    BYTE_BPE_FILE,
    SENTENCE_PIECE_FILE,
    read_vocabulary_file,
)

LANGUAGES = ("en", "de", "ru")
CLEAN_ROWS = [
    (n, generate_text(n, 200 + n, LANGUAGES[n % 3]), LANGUAGES[n % 3])
    for n in range(180)
]
# Synthetic junk that is long and varied enough to pass the base rules.
JUNK_TEXTS = {
    "shouting": generate_text(1, 300).upper().replace(" ", "!! "),
    "table": generate_text(2, 300).replace(" ", " | "),
    "hashes": " ".join(random.Random(n).randbytes(8).hex() for n in range(300)),
    "mojibake": generate_text(3, 300).replace("e", "\ue000"),
}


def reference_metrics(text, sp_processor, bpe_tokenizer):
    normalized = "".join(
        f" {word}" for word in brute_force.WORD_PATTERN.findall(text or "")
    )
    ids = sp_processor.encode(normalized[1:])
    if not ids:
        return 0, 0, 0, 0
    width = min(len(ids), 128)
    windows = [
        ids[min(start, len(ids) - width) :][:width] for start in range(0, len(ids), 128)
    ]
    entropy_bits = sum(
        n * math.log2(width / n) for window in windows for n in Counter(window).values()
    )
    return (
        len(normalized) / len(ids),
        len(normalized) / len(bpe_tokenizer.encode(normalized).ids),
        sum(map(sp_processor.is_byte, ids)) / len(ids),
        entropy_bits / (len(windows) * width * math.log2(width) or 1),
    )


def test_counts_and_metrics_match_reference_implementation(spark):
    sp_processor = SentencePieceProcessor(
        model_proto=read_vocabulary_file(None, SENTENCE_PIECE_FILE)
    )
    bpe_tokenizer = Tokenizer.from_buffer(read_vocabulary_file(None, BYTE_BPE_FILE))
    texts = [*(row[1] for row in EDGE_CASE_ROWS), *JUNK_TEXTS.values()]
    texts += ["a", "a a a a", "x y\n \nx y\n \nx y\r\n<é>"]
    for row in measure_fertility(
        with_conflicting_columns(documents_from_texts(spark, texts))
    ).collect():
        assert tuple(row[name] for name in COUNT_COLUMNS) == brute_force.word_counts(
            row.text
        )
        expected = reference_metrics(row.text, sp_processor, bpe_tokenizer)
        assert [row[name] for name in METRIC_LIMITS] == pytest.approx(
            expected, abs=1e-9
        )


@pytest.mark.parametrize(
    ("text", "script"),
    [("", "NONE"), ("12 + 3", "NONE"), ("été", "LATIN"), ("да, ok да", "CYRILLIC")],
)
def test_detects_dominant_script_by_letter_count(text, script):
    assert detect_dominant_script(text.encode()) == script


def test_bands_reject_junk_and_keep_prose_when_a_third_of_rows_are_duplicates(spark):
    junk_rows = [(1000 + n, text, "en") for n, text in enumerate(JUNK_TEXTS.values())]
    duplicate_rows = [(2000 + n, JUNK_TEXTS["shouting"], "en") for n in range(100)]
    quality_df = evaluate_quality(
        measure_fertility(
            create_documents_df(spark, CLEAN_ROWS + junk_rows + duplicate_rows)
        )
    )
    assert quality_df.filter("base_failed").isEmpty()
    assert collect_sorted_rows(quality_df.filter("kept"), "doc_id") == [
        row[:1] for row in CLEAN_ROWS
    ]
    failed_metrics = values_by_doc_id(quality_df, "out_of_band")
    assert (
        "token_entropy" in failed_metrics[1001]
        and "chars_per_piece" in failed_metrics[1002]
    )
    assert "fallback_share" in failed_metrics[1003]


def add_markup_noise(text):
    """Create synthetic junk by inserting markup between words."""
    return text.replace(" ", "*** ")


# Each case is a list of (text, source) pairs to add to 120 clean texts from ten sources.
JUNK_INJECTION_CASES = {
    "a third, from all sources": [
        (add_markup_noise(generate_text(500 + n, 300)), f"s{n % 10}") for n in range(60)
    ],
    "a hot source": [
        (add_markup_noise(generate_text(500 + n, 300)), "hot") for n in range(240)
    ],
    "near copies": [
        (add_markup_noise(f"{generate_text(500, 300)} {generate_text(n, 4)}"), None)
        for n in range(240)
    ],
}


@pytest.mark.parametrize("flood", JUNK_INJECTION_CASES)
def test_bands_are_robust_to_many_distinct_junk_texts(spark, flood):
    clean_rows = [
        (n, generate_text(n, 250 + n), "en", f"s{n % 10}") for n in range(120)
    ]
    junk_rows = [
        (1000 + n, text, "en", source)
        for n, (text, source) in enumerate(JUNK_INJECTION_CASES[flood])
    ]
    filtered_df = drop_low_quality(create_documents_df(spark, clean_rows + junk_rows))
    assert collect_sorted_rows(filtered_df, "doc_id") == [row[:1] for row in clean_rows]


def test_keeps_minority_language_without_language_or_source_columns(spark):
    texts = [generate_text(n, 300, "en" if n % 3 else "de") for n in range(120)]
    docs = documents_from_texts(spark, texts).select("doc_id", "text")
    assert drop_low_quality(docs, language_column=None).count() == len(texts)


def test_copy_cell_is_independent_of_partitioning(spark):
    texts = [generate_text(n, n % 9) for n in range(45)]
    cells = [
        values_by_doc_id(
            measure_fertility(documents_from_texts(spark, texts, n)), "copy_cell"
        )
        for n in (1, 7)
    ]
    assert cells[0] == cells[1]
    assert all((cell == -1) == (n % 9 < 4) for n, cell in cells[0].items())
    assert values_by_doc_id(
        measure_fertility(documents_from_texts(spark, [None])), "copy_cell"
    ) == {0: -1}


def test_uses_language_bands_with_fallback_to_script_bands(spark):
    bands = fit_bands(measure_fertility(create_documents_df(spark, CLEAN_ROWS)))
    german_text = generate_text(999, 300, "de")
    rows = [
        (n, german_text, language)
        for n, language in enumerate(["de", "en", None, "rare"])
    ]
    quality_df = evaluate_quality(
        measure_fertility(create_documents_df(spark, rows)), bands=bands
    )
    assert values_by_doc_id(quality_df, "kept") == {0: True, 1: False, 2: True, 3: True}


def remap_alphabet(text, start_code_point):
    """Create synthetic text by mapping a-z to consecutive code points from `start_code_point`."""
    return text.translate({ord("a") + n: start_code_point + n for n in range(26)})


@pytest.mark.parametrize("count", [49, 50])
def test_filtering_is_stable_across_script_sample_size_threshold(spark, count):
    # Synthetic data: garbled texts, the same with one extra letter, and byte-fallback script prose.
    garbled = [remap_alphabet(generate_text(n, 200), 0xE000) for n in range(count)]
    garbled_with_letter = [f"{text} \u14c4" for text in garbled]
    ethiopic = [remap_alphabet(generate_text(n, 200), 0x1200) for n in range(count)]
    latin = [generate_text(n, 300) for n in range(count - 1)]
    texts = [*ethiopic, *latin, JUNK_TEXTS["shouting"], *garbled, *garbled_with_letter]
    quality_df = evaluate_quality(measure_fertility(documents_from_texts(spark, texts)))
    assert collect_sorted_rows(quality_df.filter("kept"), "doc_id") == [
        (n,) for n in range(2 * count - 1)
    ]


def test_base_rule_thresholds_are_inclusive(spark):
    words = [f"w{n}" for n in range(50)]
    texts = [words[:49], words, words[:45] + words[:15], words[:44] + words[:15]]
    quality_df = evaluate_quality(
        measure_fertility(documents_from_texts(spark, list(map(" ".join, texts))))
    )
    assert values_by_doc_id(quality_df, "base_failed") == {
        0: True,
        1: False,
        2: False,
        3: True,
    }


def test_filter_handles_edge_case_rows_and_preserves_columns(spark):
    docs = with_conflicting_columns(create_documents_df(spark, EDGE_CASE_ROWS))
    filtered_df = drop_low_quality(docs)
    assert filtered_df.columns == docs.columns
    prose_ids = [None, None, 4, 5, 5, 6, 6, 12, 13]
    assert collect_sorted_rows(filtered_df, "doc_id", "kept") == [
        (doc_id, "mine") for doc_id in prose_ids
    ]
    assert drop_low_quality(docs.limit(0)).isEmpty()
