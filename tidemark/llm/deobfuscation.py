"""Transducers that reverse common identifier obfuscations while tracking character offsets.

Each transducer's edits are applied to the text and recorded in an `OffsetMapping`. To map a span in
the normalized text back to the original, apply the mappings in reverse order.
"""

from __future__ import annotations

import re
import unicodedata
from bisect import bisect_right
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

Edit = tuple[int, int, str]

# Cyrillic and Greek letters and typographic punctuation, mapped to their ASCII lookalikes.
HOMOGLYPHS = {
    **dict(zip("аеіјкорсѕухһԁԛԝ", "aeijkopcsyxhdqw")),
    **dict(zip("АВЕІЈКМНОРСЅТУХ", "ABEIJKMHOPCSTYX")),
    **dict(zip("αεικνορτυχ", "aeikvoptux")),
    **dict(zip("ΑΒΕΖΗΙΚΜΝΟΡΤΥΧ", "ABEZHIKMNOPTYX")),
    **dict.fromkeys("‐‑‒–−", "-"),
    **dict.fromkeys("。｡·", "."),
}
# Letters that are treated as digits inside a number.
DIGIT_HOMOGLYPHS = {"O": "0", "o": "0", "I": "1", "l": "1"}
# The digits from 0 to 9 in English, German, French and Spanish, with accents stripped.
DIGIT_NAMES = (
    "zero one two three four five six seven eight nine",
    "null eins zwei drei vier funf sechs sieben acht neun",
    "zero un deux trois quatre cinq six sept huit neuf",
    "cero uno dos tres cuatro cinco seis siete ocho nueve",
)
DIGIT_WORDS = {
    **{
        word: str(digit)
        for names in DIGIT_NAMES
        for digit, word in enumerate(names.split())
    },
    **{"oh": "0", "zwo": "2", "fuenf": "5"},
}
# Digit words that have another common meaning, so they cannot start a number written in numerals.
AMBIGUOUS_DIGIT_WORDS = ("oh", "null", "un", "sept", "neuf", "uno", "dos", "tres")
PLUS_WORDS = ("plus", "mas")
REPEAT_WORDS = {"double": 2, "triple": 3}
# Words for the "@" and "." of an email address in the same languages.
AT_WORDS = ("at", "arobase", "arroba")
DOT_WORDS = ("dot", "punkt", "point", "punto")
# After one of these, "dot" is a noun rather than a separator.
DETERMINERS = ("a", "the", "this", "that", "each", "every", "any", "some")

_REGEX_FLAGS = re.ASCII | re.IGNORECASE
_DIGIT_WORD = "|".join(DIGIT_WORDS)
_REPEAT_WORD = "|".join(REPEAT_WORDS)
_SPELLED_DIGIT_PATTERN = re.compile(
    rf"(?<![a-z])(?:(?P<repeat>{_REPEAT_WORD})[ -])?"
    rf"(?P<word>{_DIGIT_WORD}|{'|'.join(PLUS_WORDS)})(?![a-z])"
)
_GAP_BEFORE_DIGIT_PATTERN = re.compile(
    rf"[ -](?=(?P<figure>[0-9])|(?:(?:{_REPEAT_WORD})[ -])?(?:{_DIGIT_WORD})(?![a-z]))"
)
_HOMOGLYPH_NUMBER_PATTERN = re.compile(
    r"(?<![A-Za-z0-9])(?:[OoIl]*+[0-9][0-9OoIl]*+(?![A-Za-z])|(?<=[0-9]\.)[OoIl]++(?=\.[0-9]))"
)

_AT_WORD = "|".join(AT_WORDS)
_DOT_WORD = "|".join(DOT_WORDS)
_BRACKETED_AT_PATTERN = rf" ?[\[({{<] ?(?:{_AT_WORD}|@) ?[\])}}>] ?"
_BRACKETED_DOT_PATTERN = rf" ?[\[({{<] ?(?:{_DOT_WORD}|\.) ?[\])}}>] ?"
_SEPARATOR_PATTERN = re.compile(
    rf"(?=[ _&%\[({{<])(?:(?P<dot>{_BRACKETED_DOT_PATTERN}| (?:{_DOT_WORD}|\.) |_dot_|&#46;|&#x2e;)"
    rf"|(?P<word> at )|(?P<at>{_BRACKETED_AT_PATTERN}| (?:{_AT_WORD}|@) |_at_|&#64;|&#x40;|%40))",
    _REGEX_FLAGS,
)
_DNS_LABEL_PATTERN = r"[a-z0-9-]{1,63}"
_OBFUSCATED_HOST_PATTERN = re.compile(
    rf"(?!(?:{'|'.join(DETERMINERS)}) dot )"
    rf"(?:{_DNS_LABEL_PATTERN}\.){{0,8}}{_DNS_LABEL_PATTERN}(?:{_BRACKETED_DOT_PATTERN}| dot | punkt )",
    _REGEX_FLAGS,
)
_PLAIN_HOST_PATTERN = re.compile(rf"{_DNS_LABEL_PATTERN}\.[a-z]{{2}}", _REGEX_FLAGS)
_LOCAL_PART_END_PATTERN = re.compile(r"[a-z][._][a-z0-9]+\Z", _REGEX_FLAGS)
_MAX_LOCAL_PART_LENGTH = 64

# Placeholder for a character that does not fold to exactly one character. Never occurs in valid text.
_LENGTH_CHANGE_SENTINEL = "\ud800"


@dataclass
class OffsetMapping:
    """Maps offsets in one transducer's output back to its input, using the spans of its edits."""

    starts: list[int] = field(default_factory=list)
    edits: list[tuple[int, int, int]] = field(default_factory=list)

    def source_span(self, start: int, end: int) -> tuple[int, int]:
        """Return the input span that produced the given non-empty output span."""
        return self._source_of(start)[0], self._source_of(end - 1)[1]

    def _source_of(self, position: int) -> tuple[int, int]:
        n_prior_edits = bisect_right(self.starts, position)
        if n_prior_edits:
            end, source_start, source_end = self.edits[n_prior_edits - 1]
            if position < end:
                return source_start, source_end
            position += source_end - end
        return position, position + 1


class AsciiFoldingTable(dict):
    """A lazily populated `str.translate` table that folds characters to ASCII where possible."""

    def __missing__(self, code_point: int) -> str:
        folded = fold_to_ascii(chr(code_point))
        self[code_point] = folded if len(folded) == 1 else _LENGTH_CHANGE_SENTINEL
        return self[code_point]


def fold_to_ascii(character: str) -> str:
    """Return a character's ASCII form: empty if it is invisible, unchanged if it has none."""
    if character in HOMOGLYPHS:
        return HOMOGLYPHS[character]
    if character.isdecimal():
        return str(unicodedata.decimal(character))
    parts = unicodedata.normalize("NFKD", character)
    visible = "".join(
        part for part in parts if unicodedata.category(part) not in ("Cf", "Mn")
    )
    return next(
        (form for form in (visible, visible.casefold()) if form.isascii()), character
    )


def normalize(
    text: str, folding_table: AsciiFoldingTable
) -> tuple[str, list[OffsetMapping]]:
    """Normalize homoglyphs, separators and spelled digits; return the text and offset mappings."""
    mappings = []
    if not text.isascii():
        folded = text.translate(folding_table)
        positions = (
            match.start() for match in re.finditer(_LENGTH_CHANGE_SENTINEL, folded)
        )
        text, mapping = rewrite(
            folded, [(i, i + 1, fold_to_ascii(text[i])) for i in positions]
        )
        mappings.append(mapping)
    for transducer in (separators, lettered_digits, spelled_digits):
        text, mapping = rewrite(text, transducer(text))
        mappings.append(mapping)
    return text, mappings


def rewrite(text: str, edits: Iterable[Edit]) -> tuple[str, OffsetMapping]:
    """Apply sorted, non-overlapping edits (start, end, replacement)."""
    parts = []
    mapping = OffsetMapping()
    input_pos = 0
    output_pos = 0
    for start, end, replacement in edits:
        parts += (text[input_pos:start], replacement)
        mapping.starts.append(output_pos + start - input_pos)
        input_pos = end
        output_pos = mapping.starts[-1] + len(replacement)
        mapping.edits.append((output_pos, start, end))
    return "".join([*parts, text[input_pos:]]), mapping


def separators(text: str) -> Iterator[Edit]:
    """Yield edits that replace `[at]`, `(dot)`, ` dot ` and similar forms with `@` and `.`."""
    for match in _SEPARATOR_PATTERN.finditer(text):
        if match.lastgroup != "word" or _is_obfuscated_at(text, *match.span()):
            yield *match.span(), "." if match.lastgroup == "dot" else "@"


def _is_obfuscated_at(text: str, start: int, end: int) -> bool:
    """Return whether a bare `at` is an obfuscated `@`, not prose like "look at example.org"."""
    if _OBFUSCATED_HOST_PATTERN.match(text, end):
        return True
    if not _PLAIN_HOST_PATTERN.match(text, end):
        return False
    local_part = _LOCAL_PART_END_PATTERN.search(
        text, max(0, start - _MAX_LOCAL_PART_LENGTH), start
    )
    return bool(local_part) or text[start:end].isupper()


def lettered_digits(text: str) -> Iterator[Edit]:
    """Yield edits that turn `4l1l` into `4111`. Letters are only replaced alongside real digits."""
    for match in _HOMOGLYPH_NUMBER_PATTERN.finditer(text):
        for position, character in enumerate(match[0], match.start()):
            if character in DIGIT_HOMOGLYPHS:
                yield position, position + 1, DIGIT_HOMOGLYPHS[character]


def spelled_digits(text: str) -> Iterator[Edit]:
    """Yield edits that turn `plus four 4 double two` into `+4422`, removing gaps between digits."""
    # Case-insensitive regexes are much slower. U+0130 is the only capital that expands in lower().
    lowered = text.replace("İ", "I").lower()
    last_end = 0
    for match in _SPELLED_DIGIT_PATTERN.finditer(lowered):
        (start, end), word = match.span(), match["word"]
        gap = _GAP_BEFORE_DIGIT_PATTERN.match(lowered, end)
        end += bool(gap)
        if word in PLUS_WORDS:
            yield start, end, "+"
        else:
            follows_gap = start - 2 >= last_end and text[start - 1] in " -"
            follows_digit = follows_gap and text[start - 2].isdecimal()
            continues_number = (
                follows_digit or 0 < last_end == start or text.endswith("+", 0, start)
            )
            if (
                word in AMBIGUOUS_DIGIT_WORDS
                and not continues_number
                and gap
                and gap["figure"]
            ):
                continue
            digits = DIGIT_WORDS[word] * REPEAT_WORDS.get(match["repeat"], 1)
            yield start - follows_digit, end, digits
        last_end = end
