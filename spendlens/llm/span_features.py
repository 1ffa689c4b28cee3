"""Tokenization and feature extraction for scoring spans with a semi-Markov CRF.

A token is a run of letters and digits, or a single punctuation mark. A feature is an integer index
into one shared weight table, in which each feature template has its own range.
"""

from __future__ import annotations

from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa

from spendlens.llm.arrays import sizes_to_offsets, concat_ranges
from spendlens.llm.pii_patterns import LUHN_DOUBLED
from spendlens.llm.words import (
    LETTER_OR_DIGIT,
    NOT_SPACE,
    Words,
    concat_utf8_bytes,
    char_class_mask,
)

MAX_WORDS = 4096

# Bin edges for lengths in bytes.
_TOKEN_LENGTH_BINS = (2, 3, 4, 5, 6, 9, 12, 20)
_SPAN_LENGTH_BINS = (3, 5, 7, 9, 11, 13, 16, 20, 25, 33, 49)
_FEW, _MAX_COUNT = 7, 31

# A shape ID is 2 * code, plus 1 after whitespace. The code is ASCII for punctuation, or 128+ for a style and length.
_LOWER, _CAPITALISED, _UPPER, _MIXED_CASE, _OCTET, _NUMBER, _CODE, _UPPER_CODE = range(
    8
)
_NUM_SHAPES = 2 * (128 + 8 * (len(_TOKEN_LENGTH_BINS) + 1))

# Token templates as (attribute, offset), relative to a span's first token, last token or each of its tokens.
START_FEATURES = (
    ("shape", 0),
    ("word", 0),
    ("shape", -1),
    ("word", -1),
    ("word", -2),
    ("word", -3),
)
END_FEATURES = (("shape", 0), ("word", 0), ("shape", 1))
INSIDE_FEATURES = (("shape", 0), ("word", 0))
FEATURES_BY_ROLE = (START_FEATURES, END_FEATURES, INSIDE_FEATURES)

# Span template sizes: token count, whitespace and punctuation counts, digit count and Luhn check, byte length.
_SPAN_SIZES = (
    _MAX_COUNT + 1,
    (_FEW + 1) ** 2,
    2 * _MAX_COUNT + 2,
    len(_SPAN_LENGTH_BINS) + 1,
)

_TOKEN_SIZES = [
    _NUM_SHAPES if attr == "shape" else MAX_WORDS + 2
    for role in FEATURES_BY_ROLE
    for attr, _ in role
]
*_BASES, FEATURES = accumulate([*_SPAN_SIZES, *_TOKEN_SIZES], initial=0)
SPAN_TEMPLATES = [slice(base, base + size) for base, size in zip(_BASES, _SPAN_SIZES)]


class Tokens:
    """A tokenized batch of texts. The tokens of text ``t`` are in the range ``offsets[t]:offsets[t + 1]``."""

    def __init__(self, texts: pa.Array):
        self._data, self._text_starts = concat_utf8_bytes(texts)
        is_non_space, is_alnum = (
            char_class_mask(self._data, char_class)
            for char_class in (NOT_SPACE, LETTER_OR_DIGIT)
        )
        word_continues = np.append(is_alnum[:-1] & is_alnum[1:], False)
        self._starts = np.flatnonzero(is_non_space & ~np.roll(word_continues, 1))
        self._ends = np.flatnonzero(is_non_space & ~word_continues) + 1
        self.offsets = np.searchsorted(self._starts, self._text_starts)

        upper_positions, digit_positions = (
            np.flatnonzero(char_class_mask(self._data, char_class))
            for char_class in ("[A-Z]", "[0-9]")
        )
        lowercased = self._data.copy()
        lowercased[upper_positions] += ord("a") - ord("A")
        self.hashes = Words(lowercased, self._starts, self._ends, self.offsets).hashes()
        follows_space = ~is_non_space[self._starts - 1]
        digit_counts = self._count(digit_positions)
        self._shapes = (
            2
            * self._shape(
                is_alnum[self._starts], self._count(upper_positions), digit_counts
            )
            + follows_space
        )
        self._gaps_before = sizes_to_offsets(follows_space)
        self._digits_before = sizes_to_offsets(digit_counts)
        self._marks_before = sizes_to_offsets(~is_alnum[self._starts])
        digits = self._data[digit_positions] - ord("0")
        is_odd = np.arange(len(digit_positions)) % 2
        doubled = np.take(LUHN_DOUBLED, digits)
        self._luhn_sums = np.stack(
            [
                sizes_to_offsets(np.where(is_odd == parity, doubled, digits))
                for parity in (0, 1)
            ]
        )

    def __len__(self) -> int:
        return len(self._starts)

    def token_features(self, vocabulary: np.ndarray) -> list[np.ndarray]:
        """Return a (templates, tokens) matrix of feature indices for each role in ``FEATURES_BY_ROLE``."""
        word_ids = pd.Index(vocabulary).get_indexer(self.hashes) + 2
        attrs = {
            "shape": self._shapes.astype(np.int32),
            "word": word_ids.astype(np.int32),
        }
        bases = iter(_BASES[len(_SPAN_SIZES) :])
        return [
            np.stack(
                [
                    next(bases) + self._shifted(attrs[attr], offset)
                    for attr, offset in role
                ]
            )
            for role in FEATURES_BY_ROLE
        ]

    def span_features(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """Return a (templates, spans) matrix of span-level feature indices."""
        digit_start = self._digits_before[first]
        digit_end = self._digits_before[last + 1]
        passes_luhn = (
            self._luhn_sums[digit_end % 2, digit_end]
            - self._luhn_sums[digit_end % 2, digit_start]
        ) % 10 == 0
        gap_counts = np.minimum(
            self._gaps_before[last + 1] - self._gaps_before[first + 1], _FEW
        )
        values = (
            np.minimum(last - first, _MAX_COUNT),
            gap_counts * (_FEW + 1)
            + np.minimum(
                self._marks_before[last + 1] - self._marks_before[first], _FEW
            ),
            2 * np.minimum(digit_end - digit_start, _MAX_COUNT) + passes_luhn,
            np.digitize(self._ends[last] - self._starts[first], _SPAN_LENGTH_BINS),
        )
        return np.stack([base + value for base, value in zip(_BASES, values)])

    def text_of(self, token_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each token."""
        return np.searchsorted(self.offsets, token_indices, side="right") - 1

    def code_points(
        self, first: np.ndarray, last: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end offsets of token spans within their texts, in code points."""
        continuation_positions = np.flatnonzero(self._data >> 6 == 0b10)
        byte_offsets = (
            self._text_starts[self.text_of(first)],
            self._starts[first],
            self._ends[last],
        )
        text_start, start, end = (
            offset - np.searchsorted(continuation_positions, offset)
            for offset in byte_offsets
        )
        return start - text_start, end - text_start

    def _count(self, byte_positions: np.ndarray) -> np.ndarray:
        return np.bincount(
            np.searchsorted(self._starts, byte_positions, side="right") - 1,
            minlength=len(self),
        )

    def _shape(
        self, is_word: np.ndarray, upper_counts: np.ndarray, digit_counts: np.ndarray
    ) -> np.ndarray:
        """Return each token's shape code. Letter-only words omit length to avoid overfitting to the training language."""
        shapes = np.where(
            is_word, 128 + _LOWER, self._data[self._starts].astype(np.int64)
        )
        styled_indices = np.flatnonzero(upper_counts + digit_counts)
        starts = self._starts[styled_indices]
        upper_counts = upper_counts[styled_indices]
        digit_counts = digit_counts[styled_indices]
        lengths = self._ends[styled_indices] - starts
        prefixes = self._data[starts[:, None] + np.arange(3)].view("S3").ravel()
        style_masks = {
            _OCTET: (digit_counts == lengths)
            & ((lengths < 3) | (lengths == 3) & (prefixes <= b"255")),
            _NUMBER: digit_counts == lengths,
            _UPPER_CODE: (digit_counts > 0) & (upper_counts > 0),
            _CODE: digit_counts > 0,
            _CAPITALISED: (upper_counts == 1) & (self._data[starts] <= ord("Z")),
            _UPPER: upper_counts == lengths,
        }
        style = np.select(list(style_masks.values()), list(style_masks), _MIXED_CASE)
        shapes[styled_indices] = (
            128
            + style
            + 8
            * np.where(digit_counts > 0, np.digitize(lengths, _TOKEN_LENGTH_BINS), 0)
        )
        return shapes

    def _shifted(self, values: np.ndarray, offset: int) -> np.ndarray:
        """Return the value ``offset`` tokens away from each token, or 0 if that falls outside its text."""
        shifted = np.roll(values, -offset)
        pad_counts = np.minimum(np.diff(self.offsets), abs(offset))
        shifted[
            concat_ranges(
                self.offsets[:-1] if offset < 0 else self.offsets[1:] - pad_counts,
                pad_counts,
            )
        ] = 0
        return shifted
