"""Finds benchmark passages in training documents, tolerating some word substitutions.

A spaced seed is a mask such as `##--##--##`. Applied to a text, it hashes the words at `#` and
ignores those at `-`, so a substitution in a gap does not change the hash. Document seeds are joined
to benchmark seeds, and each hit is then verified by comparing the surrounding words.
Everything uses the DataFrame API and runs in the JVM, in a single pass over the documents.

See Kucherov, Noé and Roytberg, "Multiseed lossless filtration", 2005.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    bit_or,
    broadcast,
    col,
    count_distinct,
    count_if,
    explode,
    expr,
    get,
    greatest,
    inline,
    isnull,
    least,
    lit,
    lower,
    regexp_replace,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from tidemark.llm.frames import (
    attach,
    row_key,
    unique_column_name,
    materialize_lookup,
    text_or_empty,
)
from tidemark.session import materialize_with_metrics

# Maximum number of 64-bit rows in the Bloom filter that prunes seeds before the join.
BLOOM_FILTER_ROWS = 2**21
# Long texts are searched in overlapping chunks, so that no row carries all of a text's words.
_CHUNK_WORDS = 512

_UNSPACED_SCRIPTS = (
    "Han Hiragana Katakana Bopomofo Yi Thai Lao Khmer Myanmar Tai_Le New_Tai_Lue Tai_Tham Tai_Viet"
    " Javanese Balinese"
).split()
# Matches a character in those scripts, or a kana length mark, with its combining marks. The leading
# range check skips the script lookups for letters of most other scripts.
_UNSPACED_CHARACTER_PATTERN = (
    r"(?=[\x{0E00}-\x{3FFFF}])[\x{30FC}\x{FF70}"
    + "".join(rf"\p{{Is{script}}}" for script in _UNSPACED_SCRIPTS)
    + r"]\p{M}*"
)


def _hashed_positions(mask: str) -> list[int]:
    return [pos for pos, char in enumerate(mask) if char == "#"]


@dataclass(frozen=True)
class OverlapRule:
    """The criteria for an overlap, and the seed masks used to detect one.

    An overlap is `window` consecutive words of an item, of which at most `substitutions` differ in
    the document. A shorter item must match in full, with at most one substitution. Items with fewer
    than `min_words` words are ignored as too common. Masks that could miss an overlap are rejected.
    """

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("##--##--##", "#-#-#-#-#-#")
    min_words: int = 8

    def __post_init__(self) -> None:
        if not 0 < self.min_words <= self.window:
            raise ValueError("min_words must lie between 1 and the window")
        seed_positions = [
            {shift + pos for pos in _hashed_positions(mask)}
            for mask, shift in self.placements()
        ]
        for replaced in combinations(range(self.window), self.substitutions):
            if not any(positions.isdisjoint(replaced) for positions in seed_positions):
                raise ValueError(
                    f"the masks miss a window whose words {replaced} are replaced"
                )

    def placements(self) -> list[tuple[str, int]]:
        """Return every (mask, shift) pair that fits within the window."""
        return [
            (mask, shift)
            for mask in self.masks
            for shift in range(self.window - len(mask) + 1)
        ]

    @property
    def short_substitutions(self) -> int:
        """The maximum number of substitutions for items shorter than the window."""
        return min(1, self.substitutions, self.min_words - 1)

    @property
    def short_mask(self) -> str:
        """The seed mask for items shorter than the window."""
        gap = "-" * self.short_substitutions
        return gap.join("#" * (self.min_words // (len(gap) + 1)))

    def short_placements(self) -> list[tuple[str, int]]:
        """Return disjoint placements of `short_mask`, so a substitution affects at most one."""
        return [
            (self.short_mask, shift) for shift in range(self.short_substitutions + 1)
        ]


def find_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: OverlapRule = OverlapRule(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return one row per overlapping pair of document and `benchmark` item (item_id, text).

    Words are runs of letters and digits, compared in lower case. In scripts without spaces, such as
    Chinese, Japanese and Thai, each character is a word. The result has the id, `item_id`,
    `n_windows` (the number of overlap start positions), `first_word` and `end_word` (the span of
    the overlaps, zero-based, end exclusive) and `substitutions` (in the best-matching window).

    Uncontaminated, null and empty texts produce no rows, nor does empty input on either side.
    Duplicate rows in either input count once, null ids are reported as null, and other columns are
    ignored.
    """
    passages, has_short_items = _build_benchmark_windows(benchmark, rule)
    matches = _find_verified_matches(
        docs, passages, has_short_items, rule, id_column, text_column
    )
    items = materialize_lookup(
        passages.select("passage", "item_id"), "items", 8 * rule.window
    )
    overlaps = (
        matches.join(items, "passage")
        .groupBy("row_key", "item_id")
        .agg(
            count_distinct("start").alias("n_windows"),
            F.min("start").alias("first_word"),
            F.max(col("start") + size("passage")).alias("end_word"),
            F.min("substitutions").alias("substitutions"),
        )
    )
    return overlaps.select(col("row_key.id").alias(id_column), *overlaps.columns[1:])


def remove_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: OverlapRule = OverlapRule(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the rows of `docs` for which `find_overlaps` finds no match, with all their columns.

    Null texts, empty texts and duplicates of uncontaminated rows are preserved.
    """
    passages, has_short_items = _build_benchmark_windows(benchmark, rule)
    matches = _find_verified_matches(
        docs, passages, has_short_items, rule, id_column, text_column
    )
    contaminated_keys = materialize_lookup(
        matches.select("row_key").distinct(), "contaminated"
    )
    match_column = unique_column_name(docs, "_leak")
    flagged = attach(
        docs, row_key(id_column, text_column), contaminated_keys, match_column
    )
    return flagged.filter(isnull(match_column)).drop(match_column)


def _word_hashes(text_column: str) -> Column:
    spaced = regexp_replace(
        lower(text_or_empty(text_column)), _UNSPACED_CHARACTER_PATTERN, " $0 "
    )
    words = split(spaced, r"[^\p{L}\p{M}\p{N}]+")
    return transform(array_remove(words, ""), lambda word: xxhash64(word))


def _seed_hash(words_column: str, start: Column | int, mask: str) -> Column:
    return xxhash64(
        *(get(words_column, lit(start + pos)) for pos in _hashed_positions(mask))
    )


def _build_benchmark_windows(
    benchmark: DataFrame, rule: OverlapRule
) -> tuple[DataFrame, bool]:
    """Return each item's sliding windows as word hashes, and whether any is below full length."""
    items = benchmark.select("item_id", _word_hashes("text").alias("words"))
    starts = sequence(lit(1), greatest(size("words") - rule.window + 1, lit(1)))
    windows = transform(starts, lambda start: F.slice("words", start, rule.window))
    passages = items.select("item_id", explode(windows).alias("passage"))
    passages = passages.filter(size("passage") >= rule.min_words).distinct()
    short_count = count_if(size("passage") < rule.window)
    materialized, (n_short,) = materialize_with_metrics(
        passages, "passages", short_count
    )
    return materialized, n_short > 0


def _index_windows_by_seed(passages: DataFrame, rule: OverlapRule) -> DataFrame:
    """Return one row (passage, seed, shift) per distinct passage and mask placement."""

    def build_seeds(placements: list[tuple[str, int]]) -> Column:
        seed_structs = (
            struct(
                _seed_hash("passage", shift, mask).alias("seed"),
                lit(shift).alias("shift"),
            )
            for mask, shift in placements
        )
        return array(*seed_structs)

    is_full_window = size("passage") == rule.window
    seeds = when(is_full_window, build_seeds(rule.placements())).otherwise(
        build_seeds(rule.short_placements())
    )
    return passages.select("passage").distinct().select("passage", inline(seeds))


def _bloom_filter_row() -> Column:
    return col("seed").bitwiseAND(BLOOM_FILTER_ROWS - 1)


def _bloom_filter_bits() -> Column:
    bits = (
        f"shiftleft(1L, int(shiftright(seed, {shift}) & 63))"
        for shift in (40, 46, 52, 58)
    )
    return expr(" | ".join(bits))


def _find_verified_matches(
    docs: DataFrame,
    passages: DataFrame,
    has_short_items: bool,
    rule: OverlapRule,
    id_column: str,
    text_column: str,
) -> DataFrame:
    """Return verified matches (row_key, start, passage, substitutions), one row per seed hit."""
    seeds = materialize_lookup(
        _index_windows_by_seed(passages, rule), "seeds", 8 * rule.window
    )
    masks = [*rule.masks, rule.short_mask] if has_short_items else rule.masks
    texts = docs.select(
        row_key(id_column, text_column), _word_hashes(text_column).alias("words")
    )
    doc_seeds = _explode_word_positions(texts, rule.window).withColumn(
        "seed",
        explode(array(*(_seed_hash("words", col("at"), mask) for mask in masks))),
    )

    # Prefilter with a size-capped blocked Bloom filter so few rows reach the join for any benchmark.
    bloom_filter = seeds.groupBy(_bloom_filter_row().alias("row")).agg(
        bit_or(_bloom_filter_bits()).alias("bits")
    )
    might_contain = col("bits").bitwiseAND(_bloom_filter_bits()) == _bloom_filter_bits()
    placements = rule.placements() + rule.short_placements()
    lookback = least("at", lit(max(shift for _, shift in placements)))
    candidates = doc_seeds.join(
        broadcast(bloom_filter), (_bloom_filter_row() == col("row")) & might_contain
    ).select(
        "row_key",
        "seed",
        (col("offset") + col("at")).alias("position"),
        lookback.alias("lead"),
        F.slice("words", col("at") - lookback + 1, lookback + rule.window).alias(
            "around"
        ),
    )

    window_offset = col("lead") - col("shift")
    # Using a lambda keeps this out of the code-generated loop over all words, which must stay small
    # enough for the JVM to JIT-compile.
    n_mismatches = size(
        F.filter("passage", lambda word, i: word != get("around", window_offset + i))
    )
    is_full_window = size("passage") == rule.window
    max_mismatches = when(is_full_window, rule.substitutions).otherwise(
        rule.short_substitutions
    )
    in_bounds = (window_offset >= 0) & (
        window_offset + size("passage") <= size("around")
    )
    verified = candidates.join(seeds, "seed").filter(
        in_bounds & (n_mismatches <= max_mismatches)
    )
    start = (col("position") - col("shift")).alias("start")
    return verified.select(
        "row_key", start, "passage", n_mismatches.alias("substitutions")
    )


def _explode_word_positions(texts: DataFrame, window: int) -> DataFrame:
    """Return one row per word, with its chunk (`words`), chunk `offset` and index in it (`at`)."""

    def make_chunk(start: Column) -> Column:
        offset = greatest(start - window, lit(0))
        words = F.slice("words", offset + 1, _CHUNK_WORDS + 2 * window)
        return struct(
            offset.alias("offset"), (start - offset).alias("own"), words.alias("words")
        )

    starts = sequence(lit(0), greatest(size("words") - 1, lit(0)), lit(_CHUNK_WORDS))
    chunks = texts.select("row_key", inline(transform(starts, make_chunk)))
    last_index = greatest(least(col("own") + _CHUNK_WORDS, size("words")) - 1, lit(0))
    return chunks.withColumn("at", explode(sequence("own", last_index)))
