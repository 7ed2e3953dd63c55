from itertools import combinations

import pytest

from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    documents_from_texts,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows
from tidemark.llm.decontamination import OverlapRule, find_overlaps, remove_contaminated

# The benchmark items are synthetic.
WINDOW_WORDS = [f"word{i}" for i in range(13)]
BENCHMARK_ITEMS = [
    " ".join(WINDOW_WORDS),
    generate_text(100, 40),
    generate_text(101, 9),
    "too short to count",
    "",
    None,
]


@pytest.fixture
def benchmark(spark):
    return documents_from_texts(spark, BENCHMARK_ITEMS).selectExpr(
        "doc_id as item_id", "text", "'mine' as passage"
    )


def replace_words(words, positions):
    return " ".join("other" if i in positions else word for i, word in enumerate(words))


def test_overlaps_match_brute_force(spark, benchmark):
    variants = [
        positions for count in range(4) for positions in combinations(range(13), count)
    ]
    texts = [
        f"{generate_text(n, n % 5)} {replace_words(WINDOW_WORDS, positions)}"
        for n, positions in enumerate(variants)
    ]
    texts += [
        f"{generate_text(offset, offset)} {BENCHMARK_ITEMS[0]} {generate_text(1, 20)}"
        for offset in range(495, 520)
    ]
    texts += [
        replace_words(BENCHMARK_ITEMS[1].split(), range(0, 40, 7)),
        replace_words(BENCHMARK_ITEMS[1].split(), range(0, 40, 3)),
        BENCHMARK_ITEMS[1].upper().replace(" ", ",\n"),
        f"{generate_text(2, 30)} {BENCHMARK_ITEMS[2]}",
        replace_words(BENCHMARK_ITEMS[2].split(), [8]),
        " ".join(filter(None, BENCHMARK_ITEMS)),
    ]
    expected = [
        (doc_id, item_id, len(starts), min(starts))
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(BENCHMARK_ITEMS)
        if (starts := brute_force.overlap_starts(text, item))
    ]
    overlaps_df = find_overlaps(
        documents_from_texts(spark, texts), benchmark.union(benchmark)
    )
    assert (
        collect_sorted_rows(overlaps_df, "doc_id", "item_id", "n_windows", "first_word")
        == expected
    )
    assert sum(doc_id < len(variants) for doc_id, *_ in expected) == 1 + 13 + 78


def test_short_items_match_with_at_most_one_substitution(spark):
    items = {size: [f"item{size}word{i}" for i in range(size)] for size in range(8, 13)}
    cases = [
        (size, offset, positions)
        for size in items
        for offset in (0, 3, 511)
        for count in range(3)
        for positions in combinations(range(size), count)
    ]
    texts = [
        f"{generate_text(1, offset)} {replace_words(items[size], positions)}"
        for size, offset, positions in cases
    ]
    items_df = create_documents_df(
        spark, [(size, " ".join(words)) for size, words in items.items()]
    )
    overlaps_df = find_overlaps(
        documents_from_texts(spark, texts),
        items_df.withColumnRenamed("doc_id", "item_id"),
    )
    assert collect_sorted_rows(
        overlaps_df, "doc_id", "item_id", "first_word", "substitutions"
    ) == [
        (doc_id, size, offset, len(positions))
        for doc_id, (size, offset, positions) in enumerate(cases)
        if len(positions) < 2
    ]


def test_scripts_without_spaces_are_tokenized_by_character(spark):
    # Synthetic items in Chinese, Japanese and Thai.
    items = [
        "小明有五个苹果，他给了妹妹两个，还剩几个？",
        "りんごが五つあります。スーパーで二つ買いました。",
        "มีส้มห้าผลกินไปสองผลเหลือกี่ผล",
    ]
    texts = [f"abc前文{item}后文" for item in items]
    texts += [
        items[0].replace("妹妹", "弟弟"),
        "小明有五个朋友，他们今天一起去公园散步。",
    ]
    items_df = documents_from_texts(spark, items).withColumnRenamed("doc_id", "item_id")
    overlaps_df = find_overlaps(documents_from_texts(spark, texts), items_df)
    expected = [(0, 0, 3, 0), (1, 1, 3, 0), (2, 2, 3, 0), (3, 0, 0, 2)]
    assert (
        collect_sorted_rows(
            overlaps_df, "doc_id", "item_id", "first_word", "substitutions"
        )
        == expected
    )


def test_removes_only_contaminated_rows_despite_null_or_duplicate_ids(spark, benchmark):
    contaminated_rows = [
        (6, BENCHMARK_ITEMS[1]),
        (None, BENCHMARK_ITEMS[0]),
        *[(20, f"{generate_text(3, 30_000)} {BENCHMARK_ITEMS[1]}")] * 2,
    ]
    docs = with_conflicting_columns(
        create_documents_df(spark, EDGE_CASE_ROWS + contaminated_rows)
    )
    clean_df = remove_contaminated(docs, benchmark)
    assert clean_df.columns == docs.columns
    assert collect_sorted_rows(clean_df, "doc_id", "text") == collect_sorted_rows(
        create_documents_df(spark, EDGE_CASE_ROWS), "doc_id", "text"
    )


def test_empty_inputs_produce_no_overlaps(spark, benchmark):
    assert find_overlaps(documents_from_texts(spark, []), benchmark).isEmpty()
    assert remove_contaminated(
        documents_from_texts(spark, BENCHMARK_ITEMS), benchmark.limit(0)
    ).count() == len(BENCHMARK_ITEMS)


def test_query_plan_has_no_python_udfs_or_nested_loop_joins(spark, benchmark, capsys):
    find_overlaps(documents_from_texts(spark, BENCHMARK_ITEMS), benchmark).explain()
    plan = capsys.readouterr().out
    assert not any(
        node in plan for node in ("Python", "Pandas", "InArrow", "NestedLoop")
    )


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="miss a window"):
        OverlapRule(masks=("##--##--##",))
    assert OverlapRule(window=8, substitutions=1, masks=("#-#-#-#",))
