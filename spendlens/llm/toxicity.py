"""Toxicity scoring with a factorization machine over hashed terms.

A term is a word or a word prefix, so inflected forms share features. Each term has a linear weight and a
latent factor vector, and each pair of terms in a text contributes the dot product of their vectors. This
lets the model learn that an insult is toxic together with a group name even if neither is toxic alone.

Spark extracts the terms of each distinct labelled text. Training spills them to a temporary file and
reads them back in mini-batches. Scoring is a single pass over the texts with no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from itertools import pairwise
from tempfile import TemporaryFile

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlens.llm.arrays import distinct, offsets_to_parent_indices, mix_hash64
from spendlens.llm.factorization import (
    FactorizationMachine,
    SparseBinaryMatrix,
    fit_factorization_machine,
)
from spendlens.llm.frames import bounded_sample, map_texts, iter_chunks, spread
from spendlens.llm.words import LETTER_OR_DIGIT, split_words
from spendlens.sources.storage import materialize

_STEM_BYTES = (4, 6)

# Term hash width, which bounds the model size. With fewer bits, rare words would often collide with insults.
_TERM_BITS = 24

# The log-likelihood ratio that about 1 in 10,000 uninformative terms reaches by chance.
_NOISE_PENALTY_SCALE = 8


@dataclass(frozen=True)
class ToxicityModel:
    """A factorization machine and its vocabulary: the hashed ``terms`` that have a non-zero parameter."""

    terms: np.ndarray
    machine: FactorizationMachine

    def score(self, text: Column) -> Column:
        """Return the probability that the whole text is toxic. Null is scored as an empty text with no terms."""

        @F.arrow_udf("double")
        def toxicity(texts: pa.Array) -> pa.Array:
            chunks = iter_chunks([pa.record_batch({"text": texts})])
            term_matrices = (
                _build_term_matrix(chunk["text"], self.terms) for chunk in chunks
            )
            return pa.array(
                np.concatenate(
                    [np.zeros(0), *map(self.machine.probabilities, term_matrices)]
                )
            )

        return toxicity(text)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 100_000,
    rank: int = 8,
    epochs: int = 4,
    seed: int = 0,
) -> ToxicityModel:
    """Train a toxicity model on ``docs``, joined on ``doc_id`` to the 0/1 ``toxic`` column of ``labels``.

    Identical texts are deduplicated regardless of id, then at most ``max_examples`` are sampled by text
    hash. Each term in the sample gets a weight and ``rank`` latent factors; rank 0 gives a linear model.

    Null labels and ids are skipped, and a text with conflicting labels is treated as toxic. Other columns
    are ignored. With no training examples, every text scores 1/3.
    """
    doc_labels = labels.select(
        "doc_id", (F.col("toxic").cast("int") > 0).cast("int").alias("toxic")
    ).dropna()
    doc_labels = doc_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    digest = F.xxhash64("text").alias("digest")
    labelled = docs.select("doc_id", digest).join(doc_labels, "doc_id")
    deduped = materialize(
        labelled.groupBy("digest").agg(
            F.min("doc_id").alias("doc_id"), F.max("toxic").alias("toxic")
        )
    )
    sample = materialize(bounded_sample(deduped, "digest", max_examples))
    examples = spread(docs.select("doc_id", "text", digest)).join(
        F.broadcast(sample), ["doc_id", "digest"]
    )
    featurized = materialize(
        map_texts(examples.drop("doc_id"), _pack_terms, "terms binary")
    )
    return _fit(
        featurized.select("digest", "toxic", "terms").toLocalIterator(),
        rank,
        epochs,
        seed,
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows of ``docs`` that score below ``threshold``, keeping all columns and duplicates."""
    return spread(docs).where(model.score(F.col("text")) < threshold)


def _hash_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and term hash of every term occurrence."""
    words = split_words(texts, LETTER_OR_DIGIT)
    word_text_indices = offsets_to_parent_indices(words.offsets)
    lengths = words.ends - words.starts
    text_indices = [word_text_indices]
    hashes = [words.hashes()]
    for stem_bytes in _STEM_BYTES:
        has_stem = lengths >= stem_bytes
        text_indices.append(word_text_indices[has_stem])
        hashes.append(mix_hash64(words.prefixes(stem_bytes)[has_stem], stem_bytes))
    return np.concatenate(text_indices), (
        np.concatenate(hashes) >> (64 - _TERM_BITS)
    ).view(np.int64)


def _build_term_matrix(texts: pa.Array, terms: np.ndarray) -> SparseBinaryMatrix:
    rows, hashes = _hash_terms(texts)
    columns = pd.Index(terms).get_indexer(hashes)
    return SparseBinaryMatrix(
        *_distinct_pairs(rows[columns >= 0], columns[columns >= 0]),
        (len(texts), len(terms)),
    )


def _distinct_pairs(
    text_indices: np.ndarray, terms: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    pairs = distinct(text_indices << _TERM_BITS | terms)
    return pairs >> _TERM_BITS, pairs & (1 << _TERM_BITS) - 1


def _pack_terms(texts: pa.Array) -> list[list[bytes]]:
    """Return one binary column holding each text's distinct terms, packed as 32-bit integers."""
    text_indices, terms = _distinct_pairs(*_hash_terms(texts))
    terms, offsets = terms.astype(np.int32), np.searchsorted(
        text_indices, np.arange(len(texts) + 1)
    )
    return [[terms[start:stop].tobytes() for start, stop in pairwise(offsets)]]


def _fit(
    examples: Iterable[tuple[int, int, bytes]], rank: int, epochs: int, seed: int
) -> ToxicityModel:
    """Fit on (digest, label, packed terms) tuples. Input order and duplicates do not affect the result."""
    counts = np.zeros((2, 1 << _TERM_BITS), np.int32)
    spill_index = {}
    with TemporaryFile() as spill_file:
        for digest, label, packed_terms in examples:
            if digest not in spill_index:
                spill_index[digest] = (
                    spill_file.tell(),
                    spill_file.write(packed_terms),
                    label,
                )
                counts[label, np.frombuffer(packed_terms, np.int32)] += 1
        offsets, sizes, labels = (
            np.array([spill_index[digest] for digest in sorted(spill_index)], np.int64)
            .reshape(-1, 3)
            .T
        )
        terms = np.flatnonzero(counts.any(axis=0))
        # Sort terms by descending frequency for CPU cache locality.
        terms = terms[np.argsort(-counts[:, terms].sum(axis=0), kind="stable")]
        counts, term_to_feature = counts[:, terms], np.zeros(1 << _TERM_BITS, np.int32)
        term_to_feature[terms] = np.arange(len(terms))

        def read_example(index: int) -> np.ndarray:
            spill_file.seek(offsets[index])
            return np.frombuffer(spill_file.read(sizes[index]), np.int32)

        for index, offset in enumerate(offsets):
            features = term_to_feature.take(read_example(index))
            spill_file.seek(offset)
            spill_file.write(features.tobytes())
        penalties = _term_penalties(
            *counts, rate=(labels.sum() + 1) / (len(labels) + 2)
        )
        fm = fit_factorization_machine(
            read_example, labels, counts.sum(axis=0), penalties, rank, epochs, seed
        )
    # Prune terms whose parameters are all zero: they affect no score, so the executors do not need them.
    is_active = (fm.weights != 0) | fm.factors.any(axis=1)
    return ToxicityModel(
        terms[is_active],
        FactorizationMachine(fm.bias, fm.weights[is_active], fm.factors[is_active]),
    )


def _term_penalties(
    clean_counts: np.ndarray, toxic_counts: np.ndarray, rate: float
) -> np.ndarray:
    """Compute each term's regularization penalty from its per-class document counts and the toxic base ``rate``.

    The penalty approximates the gradient expected from noise alone, and shrinks as the term's
    log-likelihood ratio grows.
    """
    doc_counts = clean_counts + toxic_counts

    def class_llr(observed: np.ndarray, prior: float) -> np.ndarray:
        return observed * np.log(np.maximum(observed, 1) / (doc_counts * prior))

    llr = class_llr(toxic_counts, rate) + class_llr(clean_counts, 1 - rate)
    multiplier = np.clip(_NOISE_PENALTY_SCALE**2 / (llr**2 + 1), 0.1, 2)
    return multiplier * np.sqrt(doc_counts * rate * (1 - rate))
