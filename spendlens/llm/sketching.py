"""Similarity sketches and exact overlap counts for the word shingles of a batch of texts.

The sketch follows Dahlgaard, Knudsen and Thorup, "Fast Similarity Sketching" (2017).
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pandas as pd

from spendlens.llm.arrays import (
    GOLDEN_RATIO_64,
    distinct,
    sizes_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
    mix_hash64,
)
from spendlens.llm.words import Words, ngram_hashes

_EMPTY = np.iinfo(np.uint64).max
_VALUE_BITS = 48

# Number of shingle columns per matrix multiplication.
_PRODUCT_COLUMNS = 2048


def shingle_sets(words: Words, shingle_size: int) -> list[np.ndarray]:
    """Return each text's sorted, distinct shingle hashes. A non-empty text shorter than a shingle yields one."""
    padded, starts, offsets = _pad_for_shingling(words.hashes(), words, shingle_size)
    hashes = ngram_hashes(padded, shingle_size)[starts]
    return [distinct(hashes[start:stop]) for start, stop in pairwise(offsets)]


def fast_sketches(sets: list[np.ndarray], num_bins: int) -> np.ndarray:
    """Return a sketch of ``num_bins`` values per set. The fraction of matching bins estimates Jaccard similarity.

    Each round hashes every element to a bin and a value, and a bin keeps the minimum value from the
    earliest round that hit it. A set is finished once all its bins are filled, which takes one round
    for a large set. After ``num_bins`` rounds, each further round assigns all elements to one bin in
    turn, so even a single-element set fills every bin.
    """
    sizes = np.array([len(elements) for elements in sets], np.int64)
    sketches = np.full((len(sets), num_bins), _EMPTY)
    elements, unfilled = np.concatenate(sets), np.flatnonzero(sizes)
    for round_idx in range(2 * num_bins):
        if not len(unfilled):
            break
        hashes = mix_hash64(elements, round_idx)
        bin_indices = (
            ((hashes >> 32) * np.uint64(num_bins) >> 32).view(np.int64)
            if round_idx < num_bins
            else round_idx - num_bins
        )
        values = hashes * GOLDEN_RATIO_64 >> (64 - _VALUE_BITS) | np.uint64(
            round_idx << _VALUE_BITS
        )
        np.minimum.at(
            sketches.reshape(-1),
            np.repeat(unfilled * num_bins, sizes[unfilled]) + bin_indices,
            values,
        )
        has_empty_bins = sketches[unfilled].max(axis=1) == _EMPTY
        elements, unfilled = (
            elements[np.repeat(has_empty_bins, sizes[unfilled])],
            unfilled[has_empty_bins],
        )
    return sketches


def band_keys(sketches: np.ndarray, rows_per_band: int) -> np.ndarray:
    """Return an LSH key for each band of ``rows_per_band`` consecutive bins, hashing their values and positions."""
    bin_hashes = mix_hash64(
        sketches + np.arange(sketches.shape[1], dtype=np.uint64) * GOLDEN_RATIO_64
    )
    return (
        bin_hashes.reshape(len(sketches), -1, rows_per_band).sum(axis=2).view(np.int64)
    )


def shingle_overlaps(words: Words, shingle_size: int) -> np.ndarray:
    """Count shared shingles per pair of texts, comparing words rather than hashes. The diagonal holds set sizes."""
    word_ids = (
        words.strings().dictionary_encode().indices.to_numpy().astype(np.int64) + 1
    )
    padded, starts, offsets = _pad_for_shingling(word_ids, words, shingle_size)
    shingle_ids = padded[starts]
    for position in range(1, shingle_size):
        shingle_ids = pd.factorize(
            shingle_ids * (len(word_ids) + 1) + padded[starts + position]
        )[0]
    num_texts = len(words.counts)
    shingle_ids, text_indices = np.divmod(
        distinct(shingle_ids * num_texts + offsets_to_parent_indices(offsets)),
        num_texts,
    )
    set_sizes = np.bincount(text_indices, minlength=num_texts)

    is_shared = np.bincount(shingle_ids) > 1
    text_indices = text_indices[is_shared[shingle_ids]]
    col_indices = (np.cumsum(is_shared) - 1)[shingle_ids[is_shared[shingle_ids]]]
    overlaps = np.zeros((num_texts, num_texts))
    num_cols = int(is_shared.sum())
    for first_col in range(0, num_cols, _PRODUCT_COLUMNS):
        chunk = slice(
            *np.searchsorted(col_indices, [first_col, first_col + _PRODUCT_COLUMNS])
        )
        incidence = np.zeros(
            (num_texts, min(_PRODUCT_COLUMNS, num_cols - first_col)), np.float32
        )
        incidence[text_indices[chunk], col_indices[chunk] - first_col] = 1
        overlaps += incidence @ incidence.T
    np.fill_diagonal(overlaps, set_sizes)
    return overlaps.astype(np.int64)


def _pad_for_shingling(
    values: np.ndarray, words: Words, shingle_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the word values zero-padded after each text, the shingle start indices, and their per-text offsets."""
    word_counts = words.counts
    padded = np.insert(values, np.repeat(words.offsets[1:], shingle_size - 1), 0)
    shingle_counts = np.where(
        word_counts > 0, np.maximum(word_counts - shingle_size + 1, 1), 0
    )
    return (
        padded,
        concat_ranges(
            sizes_to_offsets(word_counts + shingle_size - 1)[:-1], shingle_counts
        ),
        sizes_to_offsets(shingle_counts),
    )
