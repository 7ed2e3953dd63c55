"""Brute-force reference implementations of the corpus operators."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence

import xxhash

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")
PII_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def simhash(text: str | None, width: int = 4) -> int:
    """Return the unsigned 64-bit SimHash fingerprint of the text."""
    words = WORD_PATTERN.findall(
        re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    starts = range(max(len(words) - width + 1, 1) if words else 0)
    shingles = (" ".join(words[start : start + width]) for start in starts)
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components.update(dict.fromkeys(components[b], components[a]))
    return {node: min(members) for node, members in components.items()}


def near_duplicate_components(
    fingerprints: dict[int, int], max_distance: int
) -> dict[int, int]:
    """Map each ID to its component, using the Hamming distance between all fingerprint pairs."""
    edges = (
        (a, b)
        for a, fingerprint_a in fingerprints.items()
        for b, fingerprint_b in fingerprints.items()
        if ((fingerprint_a ^ fingerprint_b) % 2**64).bit_count() <= max_distance
    )
    return connected_components(fingerprints, edges)


def overlap_starts(text: str | None, item: str | None) -> set[int]:
    """Return word offsets in `text` where an overlap with `item` starts, under the default rule."""
    words, item_words = (
        re.findall(r"[^\W_]+", (value or "").lower()) for value in (text, item)
    )
    width = min(len(item_words), 13)
    max_substitutions = 2 if width == 13 else 1
    return {
        start
        for start in range(len(words) - width + 1)
        for item_start in range(len(item_words) - width + 1)
        if width >= 8
        and sum(words[start + i] != item_words[item_start + i] for i in range(width))
        <= max_substitutions
    }


def find_plain_pii(text: str | None) -> list[tuple[str, int, int]]:
    """Return the `PII_PATTERNS` matches that pass validation, ordered by start offset and kind."""

    def is_valid(kind: str, candidate: str) -> bool:
        digits = [int(digit) for digit in re.findall("[0-9]", candidate)]
        luhn_terms = (digit * (1 + i % 2) for i, digit in enumerate(reversed(digits)))
        if kind == "card":
            return (
                12 <= len(digits) <= 19
                and sum(n // 10 + n % 10 for n in luhn_terms) % 10 == 0
            )
        if kind == "ip":
            return all(int(octet) <= 255 for octet in candidate.split("."))
        return kind == "email" or 9 <= len(digits) <= 15

    spans = [
        (kind, *match.span())
        for kind, pattern in PII_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(kind, match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def word_counts(text: str | None) -> tuple[int, int, int, int, int]:
    """Count words, characters in words, symbols, duplicate lines and words in repeated trigrams."""
    words = WORD_PATTERN.findall(text or "")
    lines = (text or "").split("\n")
    trigrams = [tuple(words[start : start + 3]) for start in range(len(words) - 2)]
    counts = Counter(trigrams)
    repeated_positions = {
        i + n
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for n in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text or "")),
        sum(
            bool(WORD_PATTERN.search(line)) and line in lines[:i]
            for i, line in enumerate(lines)
        ),
        len(repeated_positions),
    )


def repeated_spans(
    texts: Sequence[str | None], length: int
) -> list[list[tuple[int, int]]]:
    """Return each text's maximal byte spans covered by `length`-byte repeats in the corpus."""
    encoded = [(text or "").encode() for text in texts]
    counts = Counter(
        data[i : i + length] for data in encoded for i in range(len(data) - length + 1)
    )
    spans = []
    for data in encoded:
        coverage_mask = bytearray(len(data))
        for i in range(len(data) - length + 1):
            if counts[data[i : i + length]] > 1:
                coverage_mask[i : i + length] = b"x" * length
        spans.append([match.span() for match in re.finditer(b"x+", coverage_mask)])
    return spans


def count_greedy_phrases(text: bytes, reference: bytes) -> int:
    """Count the phrases in a greedy longest-match parse of `text` against `reference`."""
    phrase_count = start = 0
    while start < len(text):
        end = start + 1
        while end < len(text) and text[start : end + 1] in reference:
            end += 1
        phrase_count, start = phrase_count + 1, end
    return phrase_count


def segmentations(text: bytes, vocab: dict[bytes, int]) -> Iterator[tuple[int, ...]]:
    """Yield the token IDs of every segmentation of `text` into vocabulary pieces."""
    if not text:
        yield ()
    for end in range(1, len(text) + 1):
        if text[:end] in vocab:
            yield from (
                (vocab[text[:end]], *rest) for rest in segmentations(text[end:], vocab)
            )
