"""Vectorized tokenization and word hashing for batches of texts, with no per-word Python objects."""

from __future__ import annotations

import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from spendlens.llm.arrays import (
    GOLDEN_RATIO_64,
    sizes_to_offsets,
    concat_ranges,
    mix_hash64,
)

# Word character classes: anything except ASCII whitespace, or only digits, letters and non-ASCII characters.
NOT_SPACE = r"[^\x20\x09-\x0D]"
LETTER_OR_DIGIT = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"

_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


class Words(NamedTuple):
    """A tokenized batch of texts, where word ``i`` is ``data[starts[i]:ends[i]]``.

    Text ``t`` contains the words from ``offsets[t]`` up to, but excluding, ``offsets[t + 1]``.
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The word count of each text."""
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed in 8-byte chunks."""
        lengths = self.ends - self.starts
        hashes = (
            mix_hash64(self.prefixes(8)) + lengths.view(np.uint64) * GOLDEN_RATIO_64
        )
        long_indices = np.flatnonzero(lengths > 8)
        extra_chunks = (lengths[long_indices] - 1) // 8
        word_indices = np.repeat(long_indices, extra_chunks)
        byte_offsets = 8 * concat_ranges(np.ones_like(long_indices), extra_chunks)
        chunks = self._packed(
            self.starts[word_indices] + byte_offsets,
            np.minimum(lengths[word_indices] - byte_offsets, 8),
        )
        chunk_hashes = mix_hash64(mix_hash64(chunks) + byte_offsets.view(np.uint64))
        hashes[long_indices] += np.add.reduceat(
            chunk_hashes, sizes_to_offsets(extra_chunks)[:-1]
        )
        return hashes

    def prefixes(self, size: int) -> np.ndarray:
        """Return the first ``size`` bytes (at most 8) of each word, packed into an integer."""
        return self._packed(self.starts, np.minimum(self.ends - self.starts, size))

    def strings(self, selection: np.ndarray | slice = slice(None)) -> pa.Array:
        """Return the selected words as an Arrow binary array."""
        starts = self.starts[selection]
        lengths = self.ends[selection] - starts
        buffers = [
            None,
            pa.py_buffer(sizes_to_offsets(lengths)),
            pa.py_buffer(self.data[concat_ranges(starts, lengths)]),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(starts), buffers)

    def _packed(self, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        return eight_byte_windows(self.data)[starts] & _LOW_BYTE_MASKS[sizes]


def split_words(texts: pa.Array, char_class: str = NOT_SPACE) -> Words:
    """Tokenize each text into maximal runs of ``char_class``, lowercasing ASCII only. Null yields no words."""
    data, text_starts = concat_utf8_bytes(pc.ascii_lower(texts))
    boundaries = np.flatnonzero(
        np.diff(char_class_mask(data, char_class), prepend=False)
    )
    starts = boundaries[0::2].copy()
    ends = boundaries[1::2].copy()
    return Words(data, starts, ends, np.searchsorted(starts, text_starts))


def concat_utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate the texts as UTF-8 and return the buffer and each text's offset in it.

    Each text is followed by a space, and the buffer is padded with eight more.
    """
    encoded = texts.cast(pa.large_binary()).fill_null(b"")
    data = np.frombuffer(b" ".join([*encoded.to_pylist(), b" " * 8]), np.uint8)
    return data, sizes_to_offsets(pc.binary_length(encoded).to_numpy() + 1)


def char_class_mask(data: np.ndarray, char_class: str) -> np.ndarray:
    """Return a mask of the bytes matching ``char_class``, which must treat all non-ASCII characters alike."""
    lookup_table = bytearray(256)
    for byte in b"".join(re.findall(char_class.encode(), bytes(range(256)))):
        lookup_table[byte] = True
    return np.frombuffer(data.tobytes().translate(lookup_table), np.bool_)


def eight_byte_windows(data: np.ndarray) -> np.ndarray:
    """Return a sliding-window view that reads the 8 bytes at each position as a little-endian integer."""
    return np.ndarray((len(data) - 7,), "<u8", data, strides=(1,))


def ngram_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Return a hash of every complete n-gram of ``size`` consecutive words."""
    num_ngrams = max(len(hashes) - size + 1, 0)
    ngrams = hashes[:num_ngrams].copy()
    for offset in range(1, size):
        ngrams *= GOLDEN_RATIO_64
        ngrams += hashes[offset : offset + num_ngrams]
    return mix_hash64(ngrams)
