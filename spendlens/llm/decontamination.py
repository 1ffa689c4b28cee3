"""Detect benchmark contamination in training documents using winnowing.

Each n-gram of ``window`` words is fingerprinted by the minimum hash of its shorter k-grams. Adjacent
n-grams usually share that minimum, so a text has far fewer fingerprints than words. The fingerprint
depends only on the n-gram's words, so an n-gram has the same fingerprint in a document and in a
benchmark item, and there are no false negatives.

Document fingerprints are first checked against a bit filter of the benchmark fingerprints. Each hit is
expanded to the n-grams that produced it. These candidates are joined to the benchmark n-grams on
fingerprint and exact text, and overlapping matches are merged into spans. Matching shuffles only the
candidates, not the documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendlens.llm.arrays import to_list_array, concat_ranges
from spendlens.llm.bit_filter import BitFilter
from spendlens.llm.frames import document_key, with_document_key, map_texts
from spendlens.llm.words import LETTER_OR_DIGIT, Words, ngram_hashes, split_words
from spendlens.operators.grouping import salted_join
from spendlens.sources.storage import materialize

_NGRAMS_SCHEMA = (
    "array<struct<fingerprint: bigint, start: bigint, length: bigint, passage: binary>>"
)


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """For each row of ``docs``, find the words covered by a ``window``-word n-gram of a benchmark item.

    Items shorter than ``window`` must match in full. Words are sequences of digits, letters and non-ASCII
    characters, with A-Z lowercased. The result has ``doc_id``, ``n_words``, ``n_hit``, the sorted
    ``item_ids``, the matched word ``spans`` as ``start`` and exclusive ``end``, and ``contaminated``.

    Null and empty texts have no words and never match. Duplicate document rows are preserved and item ids
    are deduplicated. An item with a null id still matches but is omitted from ``item_ids``. Other columns
    are ignored. If the benchmark is empty, no document is contaminated.
    """
    scanned_docs, matches = _find_ngram_matches(docs, benchmark, window)
    return scanned_docs.join(_merge_overlapping_matches(matches), "row", "left").select(
        "doc_id",
        "n_words",
        F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
        F.coalesce("spans", F.array()).alias("spans"),
        F.col("n_hit").isNotNull().alias("contaminated"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Return the rows of ``docs`` that ``find_contamination`` does not flag, preserving all columns."""
    _, matches = _find_ngram_matches(docs, benchmark, window)
    matched_keys = materialize(matches.select("key").distinct())
    keyed_docs = with_document_key(docs)
    is_candidate = BitFilter(matched_keys.select(F.xxhash64("key"))).passing(
        F.xxhash64("key")
    )
    return (
        keyed_docs.filter(~is_candidate)
        .union(keyed_docs.filter(is_candidate).join(matched_keys, "key", "left_anti"))
        .select("doc.*")
    )


def winnow(hashes: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the fingerprints of all ``length``-word n-grams, and the offsets of the n-grams sharing each one."""
    kgram_size = length // 2 + 1
    kgram_hashes = ngram_hashes(hashes, kgram_size)
    n_ngrams = max(len(hashes) - length + 1, 0)
    min_hashes = kgram_hashes[:n_ngrams].copy()
    for shift in range(1, length - kgram_size + 1):
        np.minimum(min_hashes, kgram_hashes[shift : shift + n_ngrams], out=min_hashes)
    group_starts = np.flatnonzero(np.diff(min_hashes, prepend=~min_hashes[:1]))
    return min_hashes[group_starts].view(np.int64), np.append(group_starts, n_ngrams)


def _find_ngram_matches(
    docs: DataFrame, benchmark: DataFrame, window: int
) -> tuple[DataFrame, DataFrame]:
    """Return all documents with a ``row`` id and ``n_words``, and their n-gram matches with benchmark items."""
    benchmark_ngrams = materialize(_extract_benchmark_ngrams(benchmark, window))
    lengths = [
        row.length for row in benchmark_ngrams.select("length").distinct().collect()
    ] or [window]
    bit_filter = BitFilter(benchmark_ngrams.select("fingerprint"))

    def find_candidates(texts: pa.Array) -> list:
        words = split_words(texts, LETTER_OR_DIGIT)
        ngram_tables = _extract_ngrams(words, lengths, bit_filter)
        return [
            words.counts,
            _group_ngrams_by_text(pa.concat_tables(ngram_tables), len(texts)),
        ]

    scanned_docs = map_texts(
        docs.select("doc_id", document_key(), "text"),
        find_candidates,
        f"n_words bigint, runs {_NGRAMS_SCHEMA}",
    )
    scanned_docs = materialize(
        scanned_docs.withColumn("row", F.monotonically_increasing_id())
    )
    candidates = scanned_docs.select("row", "key", F.inline("runs"))
    return scanned_docs, salted_join(
        candidates, benchmark_ngrams.drop("length"), ["fingerprint", "passage"], "row"
    )


def _extract_benchmark_ngrams(benchmark: DataFrame, window: int) -> DataFrame:
    def extract_item_ngrams(texts: pa.Array) -> list:
        words = split_words(texts, LETTER_OR_DIGIT)
        ngram_lengths = np.clip(words.counts, 1, window)
        ngrams = pa.concat_tables(
            _extract_ngrams(words, np.unique(ngram_lengths).tolist())
        )
        return [
            _group_ngrams_by_text(
                ngrams.filter(
                    ngrams["length"].to_numpy()
                    == ngram_lengths[ngrams["text"].to_numpy()]
                ),
                len(texts),
            )
        ]

    items = map_texts(
        benchmark.select(F.col("item_id").alias("doc_id"), "text"),
        extract_item_ngrams,
        f"runs {_NGRAMS_SCHEMA}",
    )
    return (
        items.select(F.col("doc_id").alias("item_id"), F.inline("runs"))
        .drop("start")
        .distinct()
    )


def _extract_ngrams(
    words: Words, lengths: list[int], bit_filter: BitFilter | None = None
) -> Iterator[pa.Table]:
    """For each of ``lengths``, yield the n-grams that lie within one text and pass the optional filter."""
    hashes = words.hashes()
    for length in lengths:
        fingerprints, offsets = winnow(hashes, length)
        group_sizes = np.diff(offsets)
        if bit_filter is not None:
            group_sizes *= bit_filter.passes(fingerprints)
        starts = concat_ranges(offsets[:-1], group_sizes)
        fingerprints = np.repeat(fingerprints, group_sizes)
        text_indices = np.searchsorted(words.offsets, starts, side="right") - 1
        ngram_words = words.strings((starts[:, None] + np.arange(length)).ravel()).cast(
            pa.binary()
        )
        columns = {
            "text": text_indices,
            "fingerprint": fingerprints,
            "start": starts - words.offsets[text_indices],
            "length": np.full(len(starts), length),
            "passage": pc.binary_join(
                to_list_array(ngram_words, length * np.arange(len(starts) + 1)), b" "
            ),
        }
        yield pa.table(columns).filter(
            starts + length <= words.offsets[text_indices + 1]
        )


def _group_ngrams_by_text(ngrams: pa.Table, n_texts: int) -> pa.Array:
    ngrams = ngrams.sort_by("text")
    fields = ngrams.drop_columns("text")
    structs = pa.StructArray.from_arrays(
        [field.combine_chunks() for field in fields.columns], fields.column_names
    )
    return to_list_array(
        structs, np.searchsorted(ngrams["text"].to_numpy(), np.arange(n_texts + 1))
    )


def _merge_overlapping_matches(matches: DataFrame) -> DataFrame:
    """Merge each document's overlapping or adjacent matches into spans (gaps and islands)."""
    preceding_rows = (
        Window.partitionBy("row")
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    start = F.col("start")
    end = F.col("start") + F.col("length")
    prev_max_end = F.col("reached")
    is_new_span = prev_max_end.isNull() | (start > prev_max_end)
    starts = F.array_sort(F.collect_list(F.when(is_new_span, start)))
    ends = F.array_sort(
        F.array_append(F.collect_list(F.when(is_new_span, prev_max_end)), F.max(end))
    )
    return (
        matches.withColumn("reached", F.max(end).over(preceding_rows))
        .groupBy("row")
        .agg(
            F.sum(F.greatest(end - F.greatest(start, prev_max_end), F.lit(0))).alias(
                "n_hit"
            ),
            F.array_sort(F.collect_set("item_id")).alias("item_ids"),
            F.zip_with(
                starts, ends, lambda a, b: F.struct(a.alias("start"), b.alias("end"))
            ).alias("spans"),
        )
    )
