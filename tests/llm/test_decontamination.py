"""Test winnowing-based decontamination against brute-force n-gram matching."""

import random
from collections import defaultdict

import numpy as np

from spendlens.llm import bit_filter, decontamination
from tests.llm.support import (
    documents,
    generate_words,
    edge_case_rows,
    sort_rows,
    words_of,
)

ITEM_SCHEMA = "item_id bigint, text string"
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def brute_force_contamination(rows, items, window=10):
    ngram_index = defaultdict(set)
    for item_id, text in items:
        words = words_of(text, WORD_PATTERN)
        for start in range(max(len(words) - window + 1, bool(words))):
            ngram_index[tuple(words[start : start + window])].add(item_id)
    for doc_id, text in rows:
        words, hits, matched_ids = words_of(text, WORD_PATTERN), set(), set()
        for length in set(map(len, ngram_index)):
            for start in range(len(words) - length + 1):
                if item_ids := ngram_index.get(tuple(words[start : start + length])):
                    hits.update(range(start, start + length))
                    matched_ids |= item_ids - {None}
        spans = zip(
            sorted(n for n in hits if n - 1 not in hits),
            sorted(n + 1 for n in hits if n + 1 not in hits),
        )
        yield doc_id, len(words), len(hits), sorted(matched_ids), list(spans), bool(
            hits
        )


def collect_contamination(spark, rows, items):
    result_df = decontamination.find_contamination(
        documents(spark, rows), documents(spark, items, ITEM_SCHEMA)
    )
    return sort_rows(
        (*row[:4], list(map(tuple, row.spans)), row.contaminated)
        for row in result_df.collect()
    )


def make_contaminated_corpus():
    rng = random.Random(6)
    passages = [
        generate_words(length, length) for length in (3, 7, 9, 10, 11, 25, 40)
    ] + [["la"] * 12, ["two"]]
    items = [
        *enumerate(map(" ".join, passages)),
        (20, None),
        (21, "?!"),
        (None, "no id at"),
    ]
    items += [
        items[5],
        (22, items[5][1]),
        (23, " ".join(generate_words(200_000, "long")[-10:])),
    ]

    def sample_excerpt():
        words = rng.choice(passages)
        start = rng.choice([0, rng.randrange(len(words))])
        return (
            rng.choice([" ", ", ", "_\n"])
            .join(words[start : start + rng.randint(8, 14)])
            .replace("b", "B")
        )

    return [
        *[(n, " ".join(sample_excerpt() for _ in range(n % 4))) for n in range(200)],
        *edge_case_rows(),
    ], items


def test_contamination_matches_brute_force(spark):
    rows, items = make_contaminated_corpus()
    expected = sort_rows(brute_force_contamination(rows, items))
    assert 50 < sum(row[-1] for row in expected) < 160
    assert collect_contamination(spark, rows, items) == expected


def test_saturated_bit_filter_does_not_change_results(spark, monkeypatch):
    monkeypatch.setattr(bit_filter, "MAX_WORDS", 1)
    rows, items = make_contaminated_corpus()
    assert collect_contamination(spark, rows[:200], items) == sort_rows(
        brute_force_contamination(rows[:200], items)
    )


def test_ngrams_do_not_span_documents_and_clean_rows_keep_all_columns(spark):
    halves = ["a b c d e", "f g h i j"]
    docs = documents(
        spark,
        [
            (1, halves[0]),
            (1, halves[1]),
            (1, " ".join(halves)),
            (None, None),
            (None, None),
        ],
    )
    clean_df = decontamination.drop_contaminated(
        docs, documents(spark, [(1, " ".join(halves))], ITEM_SCHEMA)
    )
    assert sort_rows(clean_df.collect()) == sort_rows(
        row for row in docs.collect() if row.text != " ".join(halves)
    )


def test_empty_tables(spark):
    assert collect_contamination(spark, [(1, "some text")], []) == [
        (1, 2, 0, [], [], False)
    ]
    assert collect_contamination(spark, [], [(1, "some text")]) == []


def test_winnow_selects_about_a_third_of_ngrams_as_fingerprints():
    fingerprints, _ = decontamination.winnow(
        np.random.default_rng(0).integers(0, 2**64, 9000, np.uint64), 10
    )
    assert 2800 < len(fingerprints) < 3200
