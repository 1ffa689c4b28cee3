"""Test the toxicity model's held-out accuracy. The insults and group names are made-up words."""

import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from spendlens.llm.factorization import FactorizationMachine
from spendlens.llm.toxicity import drop_toxic, fit_toxicity
from tests.llm.support import documents, edge_case_rows, sort_rows, generate_text

LABELS_SCHEMA = "doc_id bigint, toxic int"


@pytest.fixture(scope="module")
def corpus(spark):
    """Build a corpus where each insult is toxic with only one of two groups, which a linear model cannot express."""
    rng, rows, labels = random.Random(8), [], []
    for doc_id in range(2400):
        insult = rng.choice(["grolx", "snarv", ""])
        group = rng.choice(["yetch", "quimp", ""])
        rows.append(
            (
                doc_id,
                f"{generate_text(8, doc_id)} {insult} {generate_text(8, -doc_id)} {group}.",
            )
        )
        labels.append(
            (doc_id, int((insult, group) in {("grolx", "yetch"), ("snarv", "quimp")}))
        )
    invalid_labels = [(None, 1), (5, None), (10**6, 1)]
    return (
        documents(spark, rows + rows[:9]),
        documents(spark, labels[:2000] * 2 + invalid_labels, LABELS_SCHEMA),
        dict(labels),
    )


@pytest.fixture(scope="module")
def model(corpus):
    return fit_toxicity(*corpus[:2])


def accuracy(corpus, model):
    docs, _, true_labels = corpus
    scored = (
        docs.filter("doc_id >= 2000")
        .select("doc_id", model.score(F.col("text")))
        .collect()
    )
    return np.mean([(score >= 0.5) == true_labels[doc_id] for doc_id, score in scored])


def test_factorization_machine_learns_interactions_that_linear_model_misses(
    corpus, model
):
    assert accuracy(corpus, model) > 0.99
    assert accuracy(corpus, fit_toxicity(*corpus[:2], rank=0)) < 0.9


def test_training_is_independent_of_row_order_and_partitioning(corpus, model):
    retrained = fit_toxicity(
        corpus[0].orderBy(F.desc("text")).repartition(3), corpus[1].repartition(5)
    )
    assert np.array_equal(retrained.terms, model.terms) and np.array_equal(
        retrained.machine.factors, model.machine.factors
    )


def test_training_deduplicates_identical_texts_with_different_ids(spark, corpus, model):
    docs, labels, true_labels = corpus
    text = docs.filter("doc_id = 20").first().text
    ids = range(5000, 6000)
    duplicate_docs = documents(spark, [(doc_id, text) for doc_id in ids])
    duplicate_labels = documents(
        spark, [(doc_id, true_labels[20]) for doc_id in ids], LABELS_SCHEMA
    )
    retrained = fit_toxicity(docs.union(duplicate_docs), labels.union(duplicate_labels))
    assert np.array_equal(retrained.terms, model.terms) and np.array_equal(
        retrained.machine.weights, model.machine.weights
    )


@pytest.mark.parametrize("ending", ["", " copy{}"])
def test_heavily_duplicated_long_text_does_not_displace_toxic_terms(spark, ending):
    insults = [f"{letter}rolx" for letter in "bcdfghjklm"]
    rows = [
        (n, f"{generate_text(12, n)} {insults[n // 4 % 10] if n % 4 == 0 else ''}")
        for n in range(1000)
    ]
    long_text = " ".join(f"{n}q" for n in range(2500))
    duplicates = [(n, long_text + ending.format(n)) for n in range(1000, 1400)]
    labels = [(n, int(n % 4 == 0)) for n in range(800)] + [
        (n, 1) for n, _ in duplicates
    ]
    fitted_model = fit_toxicity(
        documents(spark, rows + duplicates), documents(spark, labels, LABELS_SCHEMA)
    )
    clean_rows = drop_toxic(documents(spark, rows[800:]), fitted_model).collect()
    assert sorted(row.doc_id for row in clean_rows) == [
        n for n in range(800, 1000) if n % 4
    ]


def test_drop_toxic_preserves_edge_case_rows_and_detects_pair_at_end_of_long_text(
    spark, model
):
    docs = documents(
        spark, [*edge_case_rows(), (1, generate_text(200_000, 1) + " GROLX, Yetch!")]
    )
    assert sort_rows(drop_toxic(docs, model).collect()) == sort_rows(
        row for row in docs.collect() if row.doc_id != 1
    )
    assert drop_toxic(docs.limit(0), model).isEmpty()


def test_untrained_model_predicts_non_toxic(spark):
    docs = documents(spark, [(1, "text"), (2, None)])
    untrained = fit_toxicity(docs, documents(spark, [], LABELS_SCHEMA))
    assert [
        score for (score,) in docs.select(untrained.score(F.col("text"))).collect()
    ] == pytest.approx([1 / 3] * 2)


def test_factorization_machine_adds_interaction_term_per_active_feature_pair():
    rng = np.random.default_rng(0)
    machine = FactorizationMachine(
        np.array([0.3]), rng.normal(size=5), rng.normal(size=(5, 3))
    )
    interactions = sum(
        machine.factors[a] @ machine.factors[b] for a, b in combinations([0, 2, 3], 2)
    )
    log_odds = 0.3 + machine.weights[[0, 2, 3]].sum() + interactions
    assert machine.probabilities(np.array([[1, 0, 1, 1, 0]])) == pytest.approx(
        [1 / (1 + np.exp(-log_odds))]
    )
