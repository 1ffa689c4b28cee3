"""End-to-end jobs that run the corpus operators on a directory of Parquet tables.

The input tables are ``documents``, ``labels``, ``benchmark``, ``pages``, ``conversations`` and ``embeddings``,
each at ``<data_dir>/<name>.parquet``. Jobs that write files use ``output_dir``, defaulting to a new
subdirectory of the session's shared directory, and return results read back from those files.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.llm import (
    chat_template,
    hamming_search,
    personal_data,
    reply_trees,
    token_store,
    web_archive,
)
from spendlens.llm.decontamination import find_contamination
from spendlens.llm.frames import spread
from spendlens.llm.lm_scoring import score_documents
from spendlens.llm.near_duplicates import SimilarityConfig, group_near_duplicates
from spendlens.llm.pii_patterns import PATTERN_KINDS
from spendlens.llm.source_mixing import cycling_weights, plan_mix
from spendlens.llm.toxicity import fit_toxicity
from spendlens.llm.warc import header_field, record_payload
from spendlens.sources.storage import resolve_output_folder

TOKENIZER_NAME = "word_bpe_49k.json"
END_ID = 1


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the input table ``name`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def context_mixing_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's predictability with a language model trained on six of seven folds."""
    return score_documents(
        read_corpus_table(spark, data_dir, "documents"), _is_in_fold(2, folds=7)
    )


def fair_queue_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words used per document in a corpus-sized mix, with source weights cycling through 1, 2, 3."""
    return plan_mix(
        read_corpus_table(spark, data_dir, "documents"), cycling_weights
    ).usage()


def content_addressed_archive(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Archive every page as a WARC record, then reconstruct, verify and summarize each record."""
    folder = resolve_output_folder(spark, output_dir, "content_addressed_archive")
    web_archive.archive_pages(read_corpus_table(spark, data_dir, "pages"), folder)
    header = F.col("header")
    record_type = header_field(header, "WARC-Type")
    inline_payload = record_payload(F.col("record"), header)
    # A revisit record has no payload of its own, so use that of the response it refers to.
    payload = F.when(
        (F.length(inline_payload) == 0) & (record_type == "revisit"), F.col("payload")
    ).otherwise(inline_payload)
    records = web_archive.read_archive(folder).withColumn("payload", payload)
    return records.select(
        header_field(header, web_archive.PAGE_ID_FIELD).cast("bigint").alias("page_id"),
        F.length("payload").cast("bigint").alias("payload_bytes"),
        F.sha2("payload", 256).alias("payload_digest"),
        record_type.alias("record_type"),
        header_field(header, web_archive.REFERRED_PAGE_ID_FIELD)
        .cast("bigint")
        .alias("refers_to"),
    )


def format_conversations(turns: DataFrame, output_dir: str | None = None) -> DataFrame:
    """Write the conversations in ``turns`` as training texts with loss spans, and audit the written output."""
    links, messages = reply_trees.turns_to_tree(turns)
    formatted = chat_template.format_paths(reply_trees.best_paths(links), messages)
    folder = resolve_output_folder(
        turns.sparkSession, output_dir, "format_conversations"
    )
    return chat_template.audit_conversations(
        folder.write("formatted_conversations", formatted)
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by a benchmark 10-gram, and summarize the matching items."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    item_ids_csv = F.array_join(
        F.array_sort(F.col("item_ids").cast("array<string>")), ","
    )
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


def hamming_neighbors(
    spark: SparkSession, data_dir: str, k: int = 10, query_every: int = 100
) -> DataFrame:
    """Find the ``k`` nearest neighbors by sign-bit Hamming distance for ids divisible by ``query_every``."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    codes = embeddings.select(
        F.col("vec_id").alias("id"),
        hamming_search.sign_code(F.col("embedding")).alias("code"),
    )
    return hamming_search.nearest_codes(
        codes.filter(F.col("id") % query_every == 0), codes, k
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability, holding out the labels of one of five folds from training."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    is_held_out = _is_in_fold(0, folds=5)
    model = fit_toxicity(docs, labels.filter(~is_held_out))
    scored = spread(docs).select(
        "doc_id",
        is_held_out.alias("held_out"),
        model.score(F.col("text")).alias("score"),
    )
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document's PII: counts and a digest of the pattern matches, and all spans as a string."""
    docs = read_corpus_table(spark, data_dir, "documents")

    def serialize_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_matches(kind: str) -> Column:
        return (
            F.size(F.filter(pattern_matches, lambda span: span.kind == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    pattern_matches = F.filter("spans", lambda span: span.by_pattern)
    return personal_data.find_personal_data(
        docs, personal_data.fit_tagger(docs)
    ).select(
        "doc_id",
        *map(count_matches, PATTERN_KINDS),
        F.sha2(serialize_spans(pattern_matches), 256).alias("base_sha256"),
        serialize_spans(F.col("spans")).alias("spans"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using three-word shingles and an 85% similarity threshold."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return group_near_duplicates(docs, SimilarityConfig(shingle_words=3, percent=85))


def token_planes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all documents to token files, then read back each document's location and checksum."""
    return store_tokens(read_corpus_table(spark, data_dir, "documents"), output_dir)


def store_tokens(
    docs: DataFrame,
    output_dir: str | None = None,
    tokenizer_path: str | None = None,
    **options,
) -> DataFrame:
    """Run the ``token_planes`` job on ``docs``, forwarding ``options`` to ``write_tokens``.

    The default tokenizer is loaded from the directory given by the ``TOKENIZER_DIR`` environment variable.
    """
    folder = resolve_output_folder(docs.sparkSession, output_dir, "token_planes")
    tokenizer_path = tokenizer_path or os.path.join(
        os.environ["TOKENIZER_DIR"], TOKENIZER_NAME
    )
    token_store.write_tokens(docs, folder, tokenizer_path, END_ID, **options)
    return token_store.read_checksums(token_store.document_index(folder))


def _is_in_fold(fold: int, folds: int) -> Column:
    """Check whether ``doc_id`` hashes to ``fold``, one of ``folds`` deterministic folds. Null ids are in no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % folds).eqNullSafe(fold)
