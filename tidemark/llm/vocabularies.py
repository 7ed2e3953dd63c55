"""Wrappers for public tokenizers that encode each distinct word in a batch only once.

Tokens in these vocabularies never span a word boundary, so a text's token ids are the concatenated
ids of its words. Broadcast a vocabulary to ship its tokenizer file to the executors and reuse its
word cache across tasks.
"""

from __future__ import annotations

import json
import os
import string
from abc import ABC, abstractmethod
from array import array
from functools import cached_property
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tidemark.errors import InputError
from tidemark.llm.batches import from_byte_buffers, to_byte_buffers, to_utf8_bytes

BYTE_BPE_FILE = "byte_bpe_50k.json"
SENTENCE_PIECE_FILE = "piece_bpe_32k.model"

# Each cached word takes about 150 bytes.
MAX_CACHED_WORDS = 650_000
_MAX_CACHED_WORD_LENGTH = 32
_WORDS_PER_CALL = 1024

_IS_SPACE = np.isin(np.arange(256), list(string.whitespace.encode()))
_IS_LETTER = np.isin(np.arange(256), list(string.ascii_letters.encode()))
# In UTF-8, the second-to-last byte of every non-ASCII whitespace character is one of these. The
# same holds for the SentencePiece space marker.
_MAY_PRECEDE_END_OF_SPACE = np.isin(np.arange(256), [0x80, 0x81, 0x96, 0x9A, 0xC2])


def read_vocabulary_file(path: str | None, default_name: str) -> bytes:
    """Read the file at `path`, defaulting to `default_name` in the TOKENIZER_DIR directory."""
    if path is None and "TOKENIZER_DIR" not in os.environ:
        raise InputError(
            f"pass the path of {default_name}, or name its folder in TOKENIZER_DIR"
        )
    return Path(path or Path(os.environ["TOKENIZER_DIR"], default_name)).read_bytes()


class DictionaryEncodedTexts(NamedTuple):
    """Texts stored as a `sequence` of indices into `distinct` words, delimited by `offsets`."""

    distinct: list[bytes]
    sequence: pa.Array
    offsets: np.ndarray


def split_words(texts: pa.Array, byte_level: bool = False) -> DictionaryEncodedTexts:
    """Split texts before each space that follows non-whitespace, preserving every byte.

    A `byte_level` vocabulary also allows splits between a letter and punctuation, and around a
    single newline, which yields far fewer distinct words.
    """
    data, offsets = to_byte_buffers(texts)
    candidates = np.flatnonzero(data[2:] < ord("A")) + 2
    candidate_bytes = data[candidates]
    previous_bytes = data[candidates - 1]
    follows_word = (
        ~_IS_SPACE[previous_bytes] & ~_MAY_PRECEDE_END_OF_SPACE[data[candidates - 2]]
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[candidates[follows_word & (candidate_bytes == ord(" "))]] = is_boundary[
        offsets
    ] = True
    if byte_level:
        newlines = candidates[follows_word & (candidate_bytes == ord("\n"))]
        is_boundary[candidates[_IS_LETTER[previous_bytes]]] = is_boundary[newlines] = (
            True
        )
        is_boundary[newlines[_IS_LETTER[data.take(newlines + 1, mode="clip")]] + 1] = (
            True
        )
    boundaries = np.flatnonzero(is_boundary)
    encoded = from_byte_buffers(data, boundaries).dictionary_encode()
    return DictionaryEncodedTexts(
        to_utf8_bytes(encoded.dictionary),
        encoded.indices,
        np.searchsorted(boundaries, offsets),
    )


class Vocabulary(ABC):
    """Base class that encodes words and keeps their token ids in a bounded cache."""

    def __init__(self, size: int, remembered_words: int):
        self._capacity = remembered_words
        self.dtype = np.dtype(np.uint16 if size <= 2**16 else np.uint32)
        self._known: dict[bytes, bytes] = {}

    @abstractmethod
    def _encode_words(self, words: list[str]) -> list[list[int]]:
        """Return the token ids of each word using the underlying tokenizer library."""

    def encode(self, words: DictionaryEncodedTexts) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        encoded = list(map(self._known.get, words.distinct))
        cache_misses = [index for index, ids in enumerate(encoded) if ids is None]
        for start in range(0, len(cache_misses), _WORDS_PER_CALL):
            indices = cache_misses[start : start + _WORDS_PER_CALL]
            uncached = [words.distinct[index] for index in indices]
            for index, word, ids in zip(
                indices, uncached, self._encode_words([w.decode() for w in uncached])
            ):
                encoded[index] = array(self.dtype.char, ids).tobytes()
                if (
                    len(self._known) < self._capacity
                    and len(word) <= _MAX_CACHED_WORD_LENGTH
                ):
                    self._known[word] = encoded[index]
        data, offsets = to_byte_buffers(
            pa.array(encoded, pa.large_binary()).take(words.sequence)
        )
        return data.view(self.dtype), offsets[words.offsets] // self.dtype.itemsize


class ByteLevelVocabulary(Vocabulary):
    """A byte-level BPE vocabulary in `tokenizers` format. Token ids match whole-text encoding.

    With `special_as_text`, special token strings in the input are encoded as ordinary text.
    """

    def __init__(
        self,
        path: str | None = None,
        special_as_text: bool = True,
        remembered_words: int = MAX_CACHED_WORDS,
    ):
        self._definition = read_vocabulary_file(path, BYTE_BPE_FILE).decode()
        self._special_as_text = special_as_text
        config = json.loads(self._definition)
        pre_tokenizer = {"use_regex": True, **(config["pre_tokenizer"] or {})}
        required_settings = {
            "type": "ByteLevel",
            "add_prefix_space": False,
            "use_regex": True,
        }
        if (
            config["normalizer"]
            or not required_settings.items() <= pre_tokenizer.items()
        ):
            raise InputError(
                "the tokenizer must be byte-level, without normalizer or prefix space"
            )
        added_ids = (token["id"] for token in config["added_tokens"])
        super().__init__(
            max([*config["model"]["vocab"].values(), *added_ids]) + 1, remembered_words
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Disable tokenizer parallelism by default, since Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.encode_special_tokens = self._special_as_text
        return tokenizer

    def _encode_words(self, words: list[str]) -> list[list[int]]:
        encodings = self._tokenizer.encode_batch_fast(words, add_special_tokens=False)
        return [encoding.ids for encoding in encodings]


class SentencePieceVocabulary(Vocabulary):
    """A SentencePiece model for texts whose words are separated by single spaces."""

    def __init__(
        self, path: str | None = None, remembered_words: int = MAX_CACHED_WORDS
    ):
        self._model = SentencePieceProcessor(
            model_proto=read_vocabulary_file(path, SENTENCE_PIECE_FILE)
        )
        self.is_fallback = np.array(
            [self._model.is_byte(token_id) for token_id in range(len(self._model))]
        )
        super().__init__(len(self._model), remembered_words)

    def _encode_words(self, words: list[str]) -> list[list[int]]:
        return self._model.encode(
            [word.removeprefix(" ") for word in words], num_threads=1
        )
