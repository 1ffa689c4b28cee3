"""Corpus pipeline from raw documents to token files: filter, deduplicate, decontaminate, mix and tokenize.

Each stage takes a session, the previous stage's output and the input table directory. All stages but
the last preserve their input columns, including extra ones, and empty input produces empty output.
Each stage's output is persisted before the next stage reads it, so an interrupted run can resume.
"""

from __future__ import annotations

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from spendlens.llm.decontamination import drop_contaminated
from spendlens.llm.jobs import read_corpus_table, store_tokens
from spendlens.llm.near_duplicates import SimilarityConfig, drop_near_duplicates
from spendlens.llm.source_mixing import cycling_weights, plan_mix
from spendlens.llm.toxicity import drop_toxic, fit_toxicity
from spendlens.session import build_session
from spendlens.sources.storage import resolve_output_folder, scratch_scope


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model fit on the labelled ones. Null text is treated as empty."""
    return drop_toxic(
        docs, fit_toxicity(docs, read_corpus_table(spark, sf_dir, "labels"))
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row, with the smallest id, per near-duplicate cluster. Texts without words are not clustered."""
    return drop_near_duplicates(docs, SimilarityConfig(shingle_words=5, percent=80))


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows that share a word 10-gram with a benchmark item, or contain a shorter item in full."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each row up to three times to match source weights that cycle through 1, 2, 3.

    Null counts as a source. The total word count stays about the same. Rows without words are dropped.
    """
    return plan_mix(docs, cycling_weights).documents()


def write_token_files(
    spark: SparkSession, docs: DataFrame, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Tokenize every row, including duplicates, and return its location and checksum in the token files.

    The files are sorted by id, so a training loop should sample documents randomly from their index.
    """
    # Earlier stages have grown the executor heaps, which leaves less memory for the word cache.
    return store_tokens(docs, output_dir, remembered_words=1 << 17)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("source_mixing", mix_sources),
    ("token_output", write_token_files),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table. A rerun with the same ``output_dir`` skips completed stages."""
    output_folder = resolve_output_folder(spark, output_dir, "corpus_pipeline")
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage_kwargs = (
            {"output_dir": output_folder.path} if stage is write_token_files else {}
        )
        with scratch_scope():
            docs = output_folder.write_once(
                name, partial(stage, spark, docs, sf_dir, **stage_kwargs)
            )
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description="From raw documents to token files.")
    parser.add_argument(
        "data", help="folder of the tables documents, labels and benchmark"
    )
    parser.add_argument(
        "output", help="folder for each stage's documents and for the token files"
    )
    args = parser.parse_args()
    run(build_session(), args.data, args.output).selectExpr(
        "count(*) AS documents", "sum(n_tokens) AS tokens"
    ).show()
