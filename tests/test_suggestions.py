"""Tests for category and rule suggestions, evaluated on held-out rows."""

import re
from collections import Counter, defaultdict
from datetime import date

import pytest

from spendlens.operators import suggestions
from spendlens.plans import labelling
from tests.support import column, read_latest_metrics, collect_as_dicts, transactions


def get_most_common_label(counts):
    return min(counts, key=lambda label: (-counts[label], label))


def make_labelled_transactions(spark, *pairs):
    return transactions(
        spark, *[{"description": text, "category": label} for text, label in pairs]
    )


def test_suggestions_outperform_exact_match_baseline(spark, sample_book, tmp_path):
    labelled = [
        r
        for r in sample_book.expected("clean_transactions")
        if r["description"] and r["category"]
    ]
    train_rows = [row for row in labelled if row["txn_date"] < date(2026, 1, 1)]
    counts_by_description = defaultdict(Counter)
    overall_counts = Counter(row["category"] for row in train_rows)
    for row in train_rows:
        counts_by_description[row["description"]][row["category"]] += 1

    rows = collect_as_dicts(
        labelling.suggest_categories(spark, sample_book.path, tmp_path)
    )
    test_rows = [row for row in rows if row["origin"] == "ledger"]
    unclassified_lines = [
        line
        for line in sample_book.expected("unclassified_rows")
        if line["description"]
    ]
    assert (len(test_rows), len(rows) - len(test_rows)) == (
        len(labelled) - len(train_rows),
        len(unclassified_lines),
    )
    assert {row["suggested_category"] for row in rows} <= overall_counts.keys()

    correct_count = sum(
        row["suggested_category"] == row["actual_category"] for row in test_rows
    )
    baseline_correct_count = sum(
        get_most_common_label(
            counts_by_description.get(r["description"], overall_counts)
        )
        == r["actual_category"]
        for r in test_rows
    )
    assert correct_count > baseline_correct_count
    metrics = read_latest_metrics(tmp_path / "accuracy")
    assert metrics == {
        "test_rows": len(test_rows),
        "accuracy": pytest.approx(correct_count / len(test_rows)),
    }


def test_suggestions_fall_back_from_description_to_tokens_to_most_common_category(
    spark,
):
    # These merchant names are fictional.
    labelled_df = make_labelled_transactions(
        spark, ("ZED'S CABS #1", "Travel"), ("Straße 5", "Gas"), *[("MART", "Food")] * 2
    )
    descriptions = ["\tSTRASSE 5 ", "card zeds #9", "NEW CABS", "never seen", " "]
    suggested_df = suggestions.suggest_categories(
        labelled_df,
        make_labelled_transactions(spark, *[(text, "") for text in descriptions]),
    )
    assert column(suggested_df, "suggested_category") == [
        "Gas",
        "Travel",
        "Travel",
        "Food",
        "Food",
    ]


def test_suggest_categories_raises_without_labelled_rows(spark):
    with pytest.raises(ValueError, match="no labelled rows"):
        suggestions.suggest_categories(
            make_labelled_transactions(spark),
            make_labelled_transactions(spark, ("MART", "")),
        )


def test_merchant_name_variants_share_one_rule(spark):
    # These merchant names are fictional.
    other_merchants = [f"CARD {name} SHOP" for name in ("ALBA", "BRIX", "CORO", "DUNE")]
    descriptions = [
        "ZED'S CABS #1",
        "zeds cabs #2",
        "CARD ZED'S CABS",
        "PY *ZEDS",
        "#3",
        None,
        *other_merchants,
    ]
    lines_df = make_labelled_transactions(spark, *[(text, "") for text in descriptions])
    rules_df = suggestions.suggest_rules(
        lines_df,
        make_labelled_transactions(spark, *[("ZEDS", "Travel")] * 2),
        after_priority=9,
    )
    first_rule, *other_rules = sorted(rules_df.collect())
    assert tuple(first_rule) == (
        10,
        r"\bzed's\b|\bzeds\b",
        "Travel",
        "Necessary",
        "CARD ZED'S CABS",
        4,
        4,
        0.5,
    )
    assert [rule.rule_pattern for rule in other_rules] == [
        r"\balba\b",
        r"\bbrix\b",
        r"\bcoro\b",
        r"\bdune\b",
    ]
    assert {rule.spend_type for rule in other_rules} == {"Uncategorized"}


def test_suggested_rules_cover_unclassified_lines_and_agree_with_ledger_labels(
    spark, sample_book
):
    suggested_rules = sorted(
        labelling.suggest_merchant_rules(spark, sample_book.path).collect()
    )
    assert suggested_rules[0].priority > max(
        rule["priority"] for rule in sample_book.expected("merchant_rules")
    )
    compiled_rules = [
        (re.compile(rule.rule_pattern, re.IGNORECASE), rule.category)
        for rule in suggested_rules
    ]
    description_counts = Counter(
        (line["description"] or "").strip()
        for line in sample_book.expected("unclassified_rows")
    )
    del description_counts[""]
    predicted_labels = {
        text: next(
            (label for pattern, label in compiled_rules if pattern.search(text)), None
        )
        for text in description_counts
    }
    assert (
        sum(
            description_counts[text]
            for text in description_counts
            if predicted_labels[text]
        )
        > 0.99 * description_counts.total()
    )
    labelled = [
        row
        for row in sample_book.expected("clean_transactions")
        if row["description"] in description_counts
    ]
    assert sum(
        predicted_labels[row["description"]] == row["category"] for row in labelled
    ) > 0.75 * len(labelled)
