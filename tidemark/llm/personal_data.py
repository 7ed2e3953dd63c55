"""Detects and masks PII: email addresses, IP addresses, card numbers and phone numbers.

The detectors scan each text twice: as written, and after `deobfuscation` has normalized it.
Additional matches from the second pass are mapped back to offsets in the original text.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull, when

from tidemark.llm.batches import text_udf
from tidemark.llm.deobfuscation import AsciiFoldingTable, normalize
from tidemark.llm.frames import text_or_empty

PII_KINDS = ("email", "ip", "card", "phone")
_SPAN_FIELDS = {
    "kind": pa.string(),
    "start": pa.int32(),
    "end": pa.int32(),
    "disguised": pa.bool_(),
}
SPANS_TYPE = pa.list_(pa.struct(_SPAN_FIELDS))

_LOCAL_PART_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
_HOST_PATTERN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)++")
_NUMERIC_CANDIDATE_PATTERN = re.compile(r"[+0-9][ +().0-9-]{6,}")
_IP_PATTERN = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


class Span(NamedTuple):
    """A PII match, with code point offsets into the original text (end exclusive)."""

    kind: str
    start: int
    end: int
    disguised: bool


def find_personal_data(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """Add `spans`: each PII match's kind, start, end and whether it was obfuscated (`disguised`).

    Spans are sorted by start, then by kind in `PII_KINDS` order, then by end, and may overlap.
    Each row is scanned independently, in full and in linear time, so duplicate rows and nulls in
    other columns have no effect. Null or empty text has no spans; empty input returns no rows.
    """

    def detect_batch(texts: pa.Array) -> pa.Array:
        folding_table = AsciiFoldingTable()
        return pa.array(
            [find_pii_spans(text, folding_table) for text in texts.to_pylist()],
            SPANS_TYPE,
        )

    return docs.withColumn(
        "spans", text_udf(detect_batch, SPANS_TYPE)(text_or_empty(text_column))
    )


def mask_personal_data(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """Replace each PII match with a placeholder such as `[EMAIL]`, leaving other text unchanged.

    Overlapping spans are merged into one placeholder with the first span's kind. All rows are
    preserved, and null text stays null.
    """

    def mask_batch(texts: pa.Array) -> pa.Array:
        folding_table = AsciiFoldingTable()
        return pa.array(
            [
                mask_spans(text, find_pii_spans(text, folding_table))
                for text in texts.to_pylist()
            ]
        )

    masked_text = text_udf(mask_batch, pa.string())(text_or_empty(text_column))
    return docs.withColumn(text_column, when(isnotnull(text_column), masked_text))


def find_pii_spans(text: str, folding_table: AsciiFoldingTable) -> list[Span]:
    """Return the sorted spans of both plain and obfuscated PII in a text."""
    obfuscated_by_match = dict.fromkeys(_find_pii_matches(text), False)
    normalized, traces = normalize(text, folding_table)
    if normalized != text:
        for kind, start, end in _find_pii_matches(normalized):
            for trace in reversed(traces):
                start, end = trace.source_span(start, end)
            obfuscated_by_match.setdefault((kind, start, end), True)
    spans = (
        Span(*match, is_obfuscated)
        for match, is_obfuscated in obfuscated_by_match.items()
    )
    return sorted(
        spans, key=lambda span: (span.start, PII_KINDS.index(span.kind), span.end)
    )


def mask_spans(text: str, spans: list[Span]) -> str:
    """Replace the given spans with placeholders. Spans must be sorted by start."""
    parts, cursor = [], 0
    for span in spans:
        if span.start >= cursor:
            parts += (text[cursor : span.start], f"[{span.kind.upper()}]")
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])


def _find_pii_matches(text: str) -> Iterator[tuple[str, int, int]]:
    """Yield the leftmost non-overlapping matches per kind, skipping any that fail validation."""
    yield from _find_emails(text)
    for candidate in _NUMERIC_CANDIDATE_PATTERN.finditer(text):
        for match in _IP_PATTERN.finditer(text, *candidate.span()):
            octets = (octet.lstrip("0") for octet in match[0].split("."))
            if all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets):
                yield "ip", *match.span()
        for match in _CARD_PATTERN.finditer(text, *candidate.span()):
            digits = _extract_digits(match[0])
            if 12 <= len(digits) <= 19 and _passes_luhn(digits):
                yield "card", *match.span()
        for match in _PHONE_PATTERN.finditer(text, *candidate.span()):
            if 9 <= len(_extract_digits(match[0])) <= 15:
                yield "phone", *match.span()


def _find_emails(text: str) -> Iterator[tuple[str, int, int]]:
    """Find emails by scanning back from each host; matching the local part first is quadratic."""
    min_start = 0
    for host in _HOST_PATTERN.finditer(text):
        start = min_start + len(
            text[min_start : host.start()].rstrip(_LOCAL_PART_CHARACTERS)
        )
        min_start = host.start()
        if start < host.start():
            min_start = host.end()
            yield "email", start, host.end()


def _extract_digits(number: str) -> list[int]:
    return [int(character) for character in number if character.isdecimal()]


def _passes_luhn(digits: list[int]) -> bool:
    doubled = (sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
    return (sum(digits[::-2]) + sum(doubled)) % 10 == 0
