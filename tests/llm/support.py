"""Helpers for building small test corpora. All words, texts and IDs are synthetic."""

import os
import random
import re
import string
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

from pyspark.sql import functions as F

from spendlens.sources.storage import create_small_dataframe

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = "key doc row size score node digest load weight start position held_out toxic spans bits count file".split()

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_SYLLABLES = "ba de ki lo mu na pé ri so tu wa zü".split()


def generate_words(count, seed):
    """Generate ``count`` random words of one to four syllables."""
    rng = random.Random(seed)
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def generate_text(count, seed):
    return " ".join(generate_words(count, seed))


def words_of(text, pattern=r"[^\x20\x09-\x0D]+"):
    return re.findall(pattern, (text or "").translate(_LOWER))


def edge_case_rows():
    """Return (ID, text) rows with nulls, blanks, duplicates and a text longer than the per-task chunk size."""
    texts = [
        None,
        "",
        " \t\r\n",
        "One",
        "É\xa0\0 🎁\x0bTWO",
        generate_text(200_000, "long"),
        "x" * 30_000,
    ]
    return [
        *enumerate(texts, start=900),
        (903, "One"),
        (903, "same id, other text"),
        (None, "no id at all"),
    ]


def documents(spark, rows, schema="doc_id bigint, text string"):
    """Create a DataFrame from ``rows``, adding columns whose names collide with the operators' internal ones."""
    df = create_small_dataframe(spark, rows, schema)
    return df.withColumns(
        {
            name: F.lit("extra")
            for name in CONFLICTING_COLUMN_NAMES
            if name not in df.columns
        }
    )


def sort_rows(rows):
    """Return the rows as tuples in a deterministic, null-safe order."""
    return sorted(map(tuple, rows), key=repr)


def run_in_parallel(*steps):
    """Run independent steps in parallel and return their results. Spark jobs on small tables are mostly idle."""
    with ThreadPoolExecutor(len(steps)) as pool:
        return list(pool.map(lambda step: step(), steps))


def get_tokenizer_path(filename="word_bpe_49k.json"):
    return Path(os.environ["TOKENIZER_DIR"]) / filename
