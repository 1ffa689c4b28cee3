"""Tests for merchant rule classification, using brute-force matching as the reference. Merchants are synthetic."""

import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from spendlens.functions import patterns
from spendlens.operators import classification, rule_reports
from spendlens.operators.classification import RuleList, classify
from spendlens.plans import cards, inputs
from spendlens.sources.csv_files import read_csv
from spendlens.sources.starter_rules import build_starter_rules
from spendlens.sources.storage import create_small_dataframe
from tests.odd_tables import MERCHANT_RULES, make_rule_rows
from tests.support import (
    apply_column_function,
    assert_same_rows,
    column,
    get_executed_plan,
    create_input_df,
    read_latest_metrics,
    collect_as_dicts,
    read_output_table,
    write_tables,
)


@pytest.fixture(params=["inline", "join", "join without broadcast"])
def strategy(request, monkeypatch):
    if request.param != "inline":
        monkeypatch.setattr(classification, "MAX_INLINE_BYTES", -1)
        monkeypatch.setattr(classification, "MAX_OWN_LIST_BYTES", -1)
    if request.param == "join without broadcast":
        monkeypatch.setattr(classification, "MAX_BROADCAST_ANCHORS", -1)


def make_rule_list(spark, rule_patterns):
    rules = make_rule_rows(
        [(pattern, "Shopping", "Avoidable") for pattern in rule_patterns]
    )
    return RuleList(create_input_df(spark, "merchant_rules", rules))


def lines(spark, descriptions):
    return create_small_dataframe(
        spark, enumerate(descriptions), "line_id long, description string"
    )


def get_matched_priorities(spark, rule_patterns, descriptions):
    classified_df = classify(
        lines(spark, descriptions), make_rule_list(spark, rule_patterns)
    )
    return column(classified_df, "priority", by="line_id")


def first_match(regexes, description):
    matches = (
        n
        for n, regex in enumerate(regexes, 1)
        if description is not None and regex.search(description)
    )
    return next(matches, None)


def test_classify_uses_first_matching_rule(spark, strategy):
    cases = {
        "ACME MART 0412": 1,
        "ACME MART FUEL 7": 2,
        "acme mart.com": 1,
        "WIRE POS *NOODLE BAR": 4,
        "café ørn": 4,
        "THE MILOS SHOP": 5,
        "CITY PWR AUTOPAY": 6,
        "CITY PWRÉ": None,
        "x" * 20_000 + " bp": 2,
        "": None,
        None: None,
    }
    assert get_matched_priorities(
        spark, [rule[0] for rule in MERCHANT_RULES], cases
    ) == list(cases.values())


def test_empty_rule_list_classifies_nothing(spark, strategy):
    assert get_matched_priorities(spark, [], ["SHOP"]) == [None]


def test_anchor_prefilter_has_no_false_negatives(spark, strategy):
    rng = random.Random(11)
    literals = ["ab", "abab", "bé", "s", "sbks", " ", "-"]
    regex_tokens = [
        "a?",
        "b*",
        "é+",
        "a{0,2}",
        "\\b",
        "\\w",
        ".",
        "\\.",
        "\\|",
        "|",
        "|",
        "[a|s]",
        "[^b]",
    ]
    regex_tokens += [
        "(?!ab)",
        "(?<!a)",
        "(abab|s)",
        "(?:sbks)?",
        "((ab)|s)",
        "\\x61",
        "\\\\",
        "^",
        "$",
    ]
    rule_patterns = [
        "".join(
            rng.choice(rng.choice([literals, literals, regex_tokens])) for _ in range(5)
        )
        for _ in range(150)
    ]
    fragments = [*literals, "AB", "BÉ", ".", "|", "\\", "\u017f", "sbKs"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(9))) for _ in range(1000)]
    regexes = [re.compile(pattern, re.IGNORECASE) for pattern in rule_patterns]
    regexes.sort(key=lambda regex: sum(bool(regex.search(text)) for text in texts))
    rules = make_rule_list(spark, [regex.pattern for regex in regexes])

    matches_df = rules.all_matches(lines(spark, texts))
    assert {
        (row["line_id"], row["priority"]) for row in collect_as_dicts(matches_df)
    } == {
        (line_id, priority)
        for line_id, text in enumerate(texts)
        for priority, regex in enumerate(regexes, 1)
        if regex.search(text)
    }
    priorities = column(classify(lines(spark, texts), rules), "priority", by="line_id")
    assert priorities == [first_match(regexes, text) for text in texts]


def test_anchor_is_required_substring_of_every_match(spark):
    cases = {
        "\\bcity PWR": "CITY",
        "PO \\*NOODLE": "NOOD",
        "SKA-?KWORN(?! \\w+ FUEL)": "KWOR",
        "CAR PWR": "CAR ",
        "ØRNÉ": "?RN?",
        "MILO?": "",
        "(?x)A B C D": "",
    }
    assert apply_column_function(spark, patterns.anchor, cases) == list(cases.values())


def test_fold_case_handles_all_letters_that_match_ascii(spark):
    letters = [
        chr(code_point) for code_point in range(0x110000) if chr(code_point).isalpha()
    ]
    matched_df = lines(spark, letters).filter(
        patterns.matches_pattern(F.col("description"), F.lit("[A-Z]|I|K|S"))
    )
    assert matched_df.count() == 52 + 4
    assert matched_df.filter(patterns.fold_case(F.col("description")) == "?").isEmpty()


@pytest.mark.parametrize("pattern", ["SHOP(", "*SHOP", "OK|[SHOP"])
def test_invalid_pattern_fails_before_writing_output(spark, tmp_path, pattern):
    input_dir = write_tables(
        tmp_path, merchant_rules=make_rule_rows([(pattern, "Gas", "Necessary")])
    )
    with pytest.raises(ValueError, match="invalid rule pattern"):
        cards.categorize_statements(spark, input_dir, tmp_path / "out")
    assert not (tmp_path / "out").exists()


def test_invalid_ledger_rule_fails_even_if_ledger_has_no_lines(spark, tmp_path):
    rule = make_rule_rows([("(", "Gas", "Necessary")])[0] | {
        "rule_id": 1,
        "ledger_id": 5,
    }
    with pytest.raises(ValueError, match="invalid rule pattern"):
        cards.classify_with_ledger_rules(
            spark, write_tables(tmp_path, ledger_rules=[rule])
        )


def test_catalog_classification_matches_brute_force(spark, sample_book):
    rules = sorted(
        sample_book.expected("catalog_rules"), key=lambda rule: rule["priority"]
    )
    regexes = [re.compile(rule["rule_pattern"], re.IGNORECASE) for rule in rules]
    classified_df = cards.classify_with_catalog(spark, sample_book.path).select(
        "description", "priority"
    )
    for row in collect_as_dicts(classified_df.distinct()):
        position = first_match(regexes, row["description"])
        assert row["priority"] == (
            rules[position - 1]["priority"] if position else None
        )


def test_categorize_statements_writes_csv_export_reports_and_counts(
    spark, odd_book, tmp_path
):
    classified_df = cards.categorize_statements(spark, odd_book.path, tmp_path)
    assert_same_rows(
        read_csv(spark, f"{tmp_path}/categorized_csv/v1", classified_df.schema),
        classified_df,
    )
    for name in ("classification_breakdown", "unclassified_rows", "review_queue"):
        assert_same_rows(
            read_output_table(spark, tmp_path / name), odd_book.expected(name)
        )
    assert read_latest_metrics(tmp_path / "line_counts") == {
        "total_rows": len(odd_book.expected("union_statements")),
        "unclassified_rows": len(odd_book.expected("unclassified_rows")),
        "review_queue": len(odd_book.expected("review_queue")),
    }


def test_reclassification_diff_is_empty_for_identical_rule_lists(spark, odd_book):
    rules = inputs.load_rule_list(spark, odd_book.path)
    lines_df = inputs.load_statement_lines(spark, odd_book.path)
    assert rule_reports.reclassification_diff(lines_df, rules, rules).isEmpty()


def test_coverage_estimates_are_exact_for_small_groups(spark, odd_book):
    groups = defaultdict(list)
    for line in odd_book.expected("categorize_statements"):
        groups[line["received_at"].date().replace(day=1), line["category"]].append(line)
    coverage = cards.approx_rule_coverage(spark, odd_book.path).collect()
    assert Counter(map(tuple, coverage)) == Counter(
        (
            *key,
            len(group),
            len({line["description"] for line in group} - {None}),
            len({line["ledger_id"] for line in group}),
        )
        for key, group in groups.items()
    )


def test_coverage_estimates_are_close_for_large_groups_and_ignore_duplicates(spark):
    large_df = spark.range(300_000).selectExpr(
        "id % 90000 AS ledger_id",
        "concat('SHOP ', id) AS description",
        "'Gas' AS category",
        "TIMESTAMP_NTZ '2025-01-31 23:59:59' AS received_at",
    )
    baseline = rule_reports.approximate_coverage(large_df).first()
    with_duplicates = rule_reports.approximate_coverage(
        large_df.union(large_df.limit(999)).repartition(3)
    ).first()
    assert (
        baseline[3:]
        == with_duplicates[3:]
        == pytest.approx((300_000, 90_000), rel=0.05)
    )


def test_starter_rules_classify_common_merchant_types(spark):
    cases = {
        "Corner Grocery #4": "Groceries",
        "CORNER GROCERY FUEL": "Gas",
        "ZED": "Unclassified",
    }
    classified_df = classify(lines(spark, cases), RuleList(build_starter_rules(spark)))
    assert column(classified_df, "category", by="line_id") == list(cases.values())


def test_small_ledger_rule_lists_avoid_per_character_explode(spark, odd_book):
    assert "sequence(" not in get_executed_plan(
        cards.classify_with_ledger_rules(spark, odd_book.path)
    )
