"""Adapters for ``tokenizers`` and ``sentencepiece`` tokenizer files, with the safe split points for each.

BPE never merges across pre-tokens. Texts are split only at boundaries the library is guaranteed to use too. Where
a boundary is ambiguous, such as after an apostrophe, a segment spans several pre-tokens and the library splits
them. If a tokenizer's split rules are unknown, each text is a single segment, which is equally exact but slower.
"""

from __future__ import annotations

import json
import re
import string
from collections.abc import Callable
from itertools import chain
from typing import Protocol

import numpy as np
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from cytolake.functions.arrays import concatenated_ranges
from cytolake.llm.texts import ASCII_WHITESPACE, Texts

# A byte buffer with the start and end offsets of its segments.
Spans = tuple[bytes, np.ndarray, np.ndarray]

# The two normalizer/pre-tokenizer configs with known split rules, as serialized in a tokenizer file.
_BYTE_LEVEL = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True}
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_SPACE_PRESERVING_CONFIG = {
    "normalizer": None,
    "pre_tokenizer": {**_BYTE_LEVEL, "use_regex": True},
}
_SPACE_DROPPING_CONFIG = {
    "normalizer": {
        "type": "Sequence",
        "normalizers": [
            {"type": "NFC"},
            {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
            {"type": "Lowercase"},
        ],
    },
    "pre_tokenizer": {
        "type": "Sequence",
        "pretokenizers": [
            {
                "type": "Split",
                "pattern": {"Regex": _WORD_PATTERN},
                "behavior": "Removed",
                "invert": True,
            },
            {**_BYTE_LEVEL, "use_regex": False},
        ],
    },
}
_UNKNOWN, _LETTER, _DIGIT, _SIGN, _SPACE = range(5)
# The marker that SentencePiece substitutes for a space and prepends to each text.
_WORD_START = "▁"


class Vocabulary(Protocol):
    def cut(self, texts: Texts) -> Spans:
        """Split valid UTF-8 texts into segments that can be encoded independently without changing the token ids."""

    def encode(self, segments: list[str]) -> tuple[list[int], np.ndarray]:
        """Return the concatenated token ids and the token count per segment, without adding special tokens."""


def read_vocabulary(file_name: str, content: bytes) -> Vocabulary:
    """Load a ``.model`` file as a SentencePiece model and any other file as ``tokenizers`` JSON."""
    return (
        SentencePieceVocabulary(content)
        if file_name.endswith(".model")
        else JsonVocabulary(content.decode())
    )


class JsonVocabulary:
    """A ``tokenizers`` adapter that recognizes special tokens in the input. Split rules are known for two configs."""

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(tokenizer_json)
        added = config["added_tokens"]
        preprocessing = {key: config[key] for key in _SPACE_PRESERVING_CONFIG}
        self._front_end = (
            preprocessing if all(map(_is_plain_special_token, added)) else None
        )
        self._specials = re.compile(
            b"|".join(re.escape(token["content"].encode()) for token in added)
            or b"(?!)"
        )
        self._kinds = _CharacterClasses(self._kind_of)

    def cut(self, texts: Texts) -> Spans:
        if self._front_end not in (_SPACE_PRESERVING_CONFIG, _SPACE_DROPPING_CONFIG):
            return _whole(texts)
        specials = np.array(
            [match.span() for match in self._specials.finditer(texts.data)], np.int64
        ).reshape(-1, 2)
        specials = specials[
            texts.owner(specials[:, 0]) == texts.owner(specials[:, 1] - 1)
        ]
        split = (
            self._cut_keeping_spaces
            if self._front_end == _SPACE_PRESERVING_CONFIG
            else _split_dropping_spaces
        )
        data, starts, ends = split(
            Texts(texts.data, np.union1d(texts.offsets, specials))
        )
        first_idx, stop_idx = np.searchsorted(starts, specials.T)
        interior_idx = concatenated_ranges(first_idx + 1, stop_idx - first_idx - 1)
        if len(interior_idx):
            starts = np.delete(starts, interior_idx)
            ends = np.delete(ends, interior_idx - 1)
        return data, starts, ends

    def encode(self, segments: list[str]) -> tuple[list[int], np.ndarray]:
        encoding = self._tokenizer.encode(
            segments, is_pretokenized=True, add_special_tokens=False
        )
        return encoding.ids, np.bincount(
            np.array(encoding.word_ids, int), minlength=len(segments)
        )

    def _cut_keeping_spaces(self, texts: Texts) -> Spans:
        """Split between letters, digits, punctuation and whitespace. A space attaches to the following segment."""
        code_points, byte_offsets = _decode_code_points(texts)
        classes = self._kinds.of(code_points)
        is_boundary = np.zeros(len(byte_offsets), bool)
        is_boundary[np.searchsorted(byte_offsets, texts.offsets)] = True
        is_last_space = (
            (classes[:-1] == _SPACE) & (classes[1:] != _SPACE) & ~is_boundary[1:-1]
        )
        attaches_to_next = (code_points[:-1] == ord(" ")) | (
            code_points[:-1] == ord("'")
        ) & (classes[1:] == _LETTER)
        is_boundary[1:-1] |= (classes[1:] != classes[:-1]) & ~attaches_to_next
        is_boundary[:-2] |= is_last_space
        boundaries = byte_offsets.take(np.flatnonzero(is_boundary))
        return texts.data, boundaries[:-1], boundaries[1:]

    def _kind_of(self, character: str) -> int:
        pre_tokenize = self._tokenizer.pre_tokenizer.pre_tokenize_str
        samples = {"a": _LETTER, "1": _DIGIT, "!": _SIGN}.items()
        return next(
            (
                category
                for sample, category in samples
                if len(pre_tokenize(sample + character)) == 1
            ),
            _SPACE,
        )


class SentencePieceVocabulary:
    """A SentencePiece adapter that treats special tokens in the input as plain text.

    Split rules are known for BPE models whose tokens never cross a word boundary.
    """

    def __init__(self, model: bytes):
        self._processor = SentencePieceProcessor(model_proto=model)
        ids = list(range(self._processor.get_piece_size()))
        tokens = self._processor.id_to_piece(ids)
        within_words = _WORD_START in tokens and not any(
            _WORD_START in token.lstrip(_WORD_START) for token in tokens
        )
        # BPE scores are integer ranks. A unigram model sums floats, so its rounding depends on the preceding text.
        is_bpe = all(score.is_integer() for score in self._processor.get_score(ids))
        self._cuts_known = within_words and is_bpe and self._is_verbatim("a b")
        self._kinds = _CharacterClasses(self._kind_of)

    def cut(self, texts: Texts) -> Spans:
        """Split on single spaces between words. The library restores each dropped space as a word-start marker."""
        if not self._cuts_known:
            return _whole(texts)
        code_points, byte_offsets = _decode_code_points(texts)
        in_word = self._kinds.of(code_points) == _LETTER
        spaces = byte_offsets.take(
            np.flatnonzero(in_word[:-2] & (code_points[1:-1] == ord(" ")) & in_word[2:])
            + 1
        )
        keep_mask = np.ones(len(texts.data), bool)
        keep_mask[spaces[texts.owner(spaces - 1) == texts.owner(spaces + 1)]] = False
        return texts.data, *texts.spans(keep_mask)

    def encode(self, segments: list[str]) -> tuple[list[int], np.ndarray]:
        encoded = self._processor.encode(segments, num_threads=1)
        return list(chain.from_iterable(encoded)), np.fromiter(
            map(len, encoded), np.int64
        )

    def _is_verbatim(self, text: str) -> bool:
        return self._processor.normalize(text) == f" {text}".replace(" ", _WORD_START)

    def _kind_of(self, character: str) -> int:
        return (
            _LETTER
            if character not in (" ", _WORD_START) and self._is_verbatim(character)
            else _SPACE
        )


class _CharacterClasses:
    """Lazy cache of character classes from a tokenizer library, whose Unicode version may differ from Python's."""

    def __init__(self, classify: Callable[[str], int]):
        self._kind_of = classify
        self._known = np.full(0x110000, _UNKNOWN, np.uint8)

    def of(self, code_points: np.ndarray) -> np.ndarray:
        classes = self._known.take(code_points)
        if classes.all():
            return classes
        for code_point in np.unique(code_points[classes == _UNKNOWN]).tolist():
            self._known[code_point] = self._kind_of(chr(code_point))
        return self._known.take(code_points)


def _decode_code_points(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Return all code points and their starting byte offsets, plus a final end offset."""
    code_points = np.frombuffer(texts.data.decode().encode("utf-32-le"), "<u4")
    return code_points, np.flatnonzero(
        np.frombuffer(texts.data + b" ", np.uint8) & 0xC0 != 0x80
    )


def _whole(texts: Texts) -> Spans:
    starts = texts.offsets[:-1]
    ends = texts.offsets[1:]
    return texts.data, starts[ends > starts], ends[ends > starts]


def _is_plain_special_token(token: dict) -> bool:
    """Return whether an added token has the form ``<|name|>`` and is matched literally."""
    has_match_options = any(
        token[option] for option in ("single_word", "lstrip", "rstrip", "normalized")
    )
    return (
        not has_match_options
        and re.fullmatch(r"<\|[a-z_]*[a-z]\|>", token["content"]) is not None
    )


def _split_dropping_spaces(texts: Texts) -> Spans:
    """Split on ASCII whitespace and where ASCII punctuation follows an ASCII letter. Lowercase most ASCII letters."""
    raw = np.frombuffer(texts.data, np.uint8)
    lowercased = np.frombuffer(texts.data.lower(), np.uint8).copy()
    # Preserve case before non-ASCII bytes: upper and lower case may compose differently with a combining accent.
    before_non_ascii = np.flatnonzero((raw[1:] >= 0x80) & (raw[:-1] != lowercased[:-1]))
    lowercased[before_non_ascii] = raw[before_non_ascii]
    is_letter = texts.among(string.ascii_letters.encode())
    is_punctuation = texts.among(string.punctuation.encode())
    boundaries = np.append(
        texts.offsets, np.flatnonzero(is_letter[:-1] & is_punctuation[1:]) + 1
    )
    return lowercased.tobytes(), *Texts(texts.data, boundaries).spans(
        ~texts.among(ASCII_WHITESPACE)
    )
