"""Statistics computed on the UTF-8 bytes of a single text. Words are split on ASCII whitespace."""

from __future__ import annotations

import operator
import string
import unicodedata
from collections import Counter

import numpy as np

SYMBOLS = b"#*$%&|<>"

_ASCII = bytes(range(128))
_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))
_BYTE_CLASSES = {
    "upper_case": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "symbols": SYMBOLS,
    "stops": b".,;:",
    "exclamations": b"!?",
    "punctuation": string.punctuation.encode(),
    "white_space": string.whitespace.encode(),
    "beyond_ascii": bytes(range(128, 256)),
}
_CLASS_MEMBERS = np.array(
    [np.isin(range(256), list(members)) for members in _BYTE_CLASSES.values()], int
)

# The first two features are raw counts. The rest are normalized by the word, line or byte count.
PROFILE_FEATURES = (
    "words",
    "longest_word",
    "bytes_per_word",
    "short_words",
    "distinct_words",
    "commonest_word",
    "doubled_words",
    "words_in_repeats",
    "lines_per_word",
    "duplicate_lines",
    "finished_lines",
    *_BYTE_CLASSES,
)


def count_bytes(text: bytes, byte_values: bytes) -> int:
    """Count the bytes of the text that appear in `byte_values`."""
    return len(text) - len(text.translate(None, byte_values))


def count_code_points(text: bytes) -> int:
    """Return the length of the text in Unicode code points."""
    return len(text) - count_bytes(text, _CONTINUATION_BYTES)


def get_nonblank_lines(text: bytes) -> list[bytes]:
    """Return the lines that contain at least one word."""
    return [line for line in text.split(b"\n") if line.strip()]


def words_in_repeats(words: list[bytes], ngram_size: int = 3) -> int:
    """Count the words covered by an n-gram that occurs more than once."""
    ngrams = list(zip(*(words[shift:] for shift in range(ngram_size))))
    counts = Counter(ngrams)
    if len(counts) == len(ngrams):
        return 0
    is_repeated = np.fromiter(map(counts.get, ngrams), np.int64, len(ngrams)) > 1
    return np.count_nonzero(np.convolve(is_repeated, np.ones(ngram_size, bool)))


def detect_dominant_script(text: bytes) -> str:
    """Return the script with the most letters, such as LATIN or CJK, based on Unicode names.

    Private-use, unassigned and replacement characters count as letters of the script NONE.
    """
    script_counts = Counter(
        NONE=0, LATIN=count_bytes(text, string.ascii_letters.encode())
    )
    for character, count in Counter(text.translate(None, _ASCII).decode()).items():
        if character.isalpha():
            script_counts[
                unicodedata.name(character, "OTHER").partition(" ")[0]
            ] += count
        elif character == "\ufffd" or unicodedata.category(character) in ("Co", "Cn"):
            script_counts["NONE"] += count
    return max(script_counts, key=script_counts.get)


def profile_text(text: bytes) -> list[float]:
    """Compute the statistics listed in `PROFILE_FEATURES`. All are 0 for an empty text."""
    words = text.split()
    lines = get_nonblank_lines(text)
    word_counts = Counter(words)
    word_lengths = np.fromiter(map(len, words), np.int64, len(words))
    word_stats = (
        word_lengths.sum(),
        np.count_nonzero(word_lengths <= 3),
        len(word_counts),
        max(word_counts.values(), default=0),
        sum(map(operator.eq, words, words[1:])),
        words_in_repeats(words),
        len(lines),
    )
    num_terminated_lines = sum(
        line.rstrip().endswith((b".", b"!", b"?", b'"')) for line in lines
    )
    line_stats = (len(lines) - len(set(lines)), num_terminated_lines)
    byte_stats = _CLASS_MEMBERS @ np.bincount(
        np.frombuffer(text, np.uint8), minlength=256
    )
    return [
        len(words),
        word_lengths.max(initial=0),
        *(count / max(len(words), 1) for count in word_stats),
        *(count / max(len(lines), 1) for count in line_stats),
        *(byte_stats / max(len(text), 1)),
    ]
