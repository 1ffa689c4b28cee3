"""Tests that incremental jobs produce the same tables when runs are split, repeated or interrupted."""

from datetime import datetime

import pytest

from spendlens.plans import inputs, upkeep
from spendlens.sources.batches import KeyedTable
from spendlens.sources.storage import Folder
from tests.odd_tables import make_rule_rows
from tests.support import (
    assert_same_rows,
    column,
    append_input_file,
    get_file_mtimes,
    raw_rows,
    collect_as_dicts,
    stopping_at,
    read_output_table,
    write_tables,
)


def test_month_end_close_publishes_only_when_complete_and_resumes_after_failure(
    spark, odd_book, tmp_path
):
    with stopping_at("closed_ledger"):
        upkeep.month_end_close(spark, odd_book.path, tmp_path)
    assert not (tmp_path / "monthly_totals").exists()
    mtimes_before = get_file_mtimes(tmp_path)
    totals_df = upkeep.month_end_close(spark, odd_book.path, tmp_path)
    assert_same_rows(totals_df, odd_book.expected("month_end_close"))
    assert mtimes_before and mtimes_before.items() <= get_file_mtimes(tmp_path).items()


@pytest.mark.parametrize(("year", "status"), [(2000, "inserted"), (2100, "unchanged")])
def test_cutoff_affects_only_refresh_status(spark, odd_book, year, status):
    monthly_df = upkeep.refresh_monthly_features(
        spark, odd_book.path, cutoff=datetime(year, 1, 1)
    )
    expected = [
        row | {"refresh_status": status}
        for row in odd_book.expected("monthly_features")
    ]
    assert_same_rows(monthly_df, expected)


def test_incremental_merge_inserts_only_new_lines(spark, tmp_path):
    line = raw_rows({})[0] | {"statement_id": 1, "received_at": datetime(2025, 2, 1)}
    lines = [line | {"line_id": 7}, line | {"line_id": 8, "amount": "?"}]
    input_dir = write_tables(tmp_path / "in", card_b_lines=lines)
    output_dir = tmp_path / "out"
    upkeep.merge_statements_into_ledger(spark, input_dir, output_dir)
    append_input_file(input_dir, "card_a_lines", [line | {"line_id": 9}])
    merged = collect_as_dicts(
        upkeep.merge_statements_into_ledger(spark, input_dir, output_dir)
    )
    assert sorted((row["origin"], row["source_id"]) for row in merged) == [
        ("a", 9),
        ("b", 7),
    ]
    quarantined = collect_as_dicts(
        read_output_table(spark, output_dir / "unreadable_lines")
    )
    assert [(row["line_id"], row["amount"], row["reason"]) for row in quarantined] == [
        (8, "?", "bad_amount")
    ]


def test_invalid_and_unmatched_decisions_are_reported_once(spark, tmp_path):
    timestamps = dict.fromkeys(["decided_at", "received_at"], datetime(2025, 3, 1))
    decisions = [
        {
            "decision_id": decision_id,
            "txn_id": txn_id,
            "decision": decision,
            **timestamps,
        }
        for decision_id, (txn_id, decision) in enumerate(
            [(1, "fix"), (1, None), (2, "remove"), (None, "fix")]
        )
    ]
    input_dir = write_tables(
        tmp_path, ledger_txns=raw_rows({}, {}), review_decisions=decisions * 2
    )
    assert (
        upkeep.apply_review_decisions(spark, input_dir, tmp_path / "out")
        .first()
        .decision_id
        == 0
    )
    unused = collect_as_dicts(
        read_output_table(spark, tmp_path / "out" / "unused_decisions")
    )
    assert sorted((row["decision_id"], row["reason"]) for row in unused) == [
        (1, "invalid_decision"),
        (2, "no_such_row"),
        (3, "no_such_row"),
    ]


def test_next_run_picks_up_rest_of_partial_load_and_late_arriving_rows(spark, tmp_path):
    rows = raw_rows(
        {"amount": "3"},
        {"amount": "4"},
        {"amount": "3"},
        {"loaded_at": datetime(2025, 1, 9)},
    )
    input_dir = write_tables(tmp_path / "in")
    output_folder = Folder(spark, tmp_path / "out")
    for new_rows, expected_total in (
        (rows[:1], 3),
        (rows[1:3], 7),
        (rows[3:], 17),
        ([], 17),
    ):
        append_input_file(input_dir, "ledger_txns", new_rows)
        monthly_table = upkeep.update_monthly_table(
            output_folder, inputs.load_raw_ledger(spark, input_dir)
        )
        assert monthly_table.read().first().total_spend == expected_total
    assert monthly_table.changes.batches() == [0, 1, 2]


def test_merge_inserts_new_ledger_rows_unless_matched_by_statement_line(
    spark, tmp_path
):
    rows = raw_rows({"amount": "1"}, {"amount": "2"}, {"amount": "3"})
    line = rows[1] | {
        "line_id": 7,
        "statement_id": 1,
        "received_at": datetime(2025, 2, 1),
    }
    input_dir = write_tables(tmp_path / "in", ledger_txns=rows[:1], card_a_lines=[line])
    output_dir = tmp_path / "out"
    upkeep.merge_statements_into_ledger(spark, input_dir, output_dir)
    append_input_file(input_dir, "ledger_txns", rows[1:])
    merged = collect_as_dicts(
        upkeep.merge_statements_into_ledger(spark, input_dir, output_dir)
    )
    assert sorted((row["amount"], row["origin"]) for row in merged) == [
        (1, "ledger"),
        (2, "a"),
        (3, "ledger"),
    ]


def test_ledger_rows_loaded_between_runs_are_appended_and_corrected(spark, tmp_path):
    rows = raw_rows(*[{"amount": str(number)} for number in range(4)])
    timestamps = dict.fromkeys(["decided_at", "received_at"], datetime(2025, 3, 1))
    decisions = [
        {"decision_id": 1, "txn_id": 1, "decision": "remove", **timestamps},
        {
            "decision_id": 2,
            "txn_id": 4,
            "decision": "fix",
            "category": "gas",
            **timestamps,
        },
    ]
    input_dir = write_tables(tmp_path / "in", review_decisions=decisions)
    for new_rows in rows[:2], rows[2:]:
        append_input_file(input_dir, "ledger_txns", new_rows)
        reviewed_df = upkeep.apply_review_decisions(spark, input_dir, tmp_path / "out")
        appended_df = upkeep.append_uploaded_batches(spark, input_dir, tmp_path / "out")
    assert column(reviewed_df, "txn_id") == [2, 3, 4] and column(
        reviewed_df, "category"
    ) == ["Food", "Food", "Gas"]
    assert column(appended_df, "amount", by="source_id") == [0, 1, 2, 3]


def test_rule_change_restates_ledger_and_totals_after_interrupted_run(spark, tmp_path):
    rule_labelled_row = {"description": "ACME", "category": "Groceries"}
    rows = raw_rows(
        rule_labelled_row,
        rule_labelled_row | {"amount": "20"},
        {"description": "ACME"},
        rule_labelled_row | {"description": "OLD ACME"},
    )
    fix_decision = {
        "decision_id": 1,
        "txn_id": 2,
        "decision": "fix",
        "decided_at": datetime(2025, 3, 1),
    }
    input_dir = write_tables(
        tmp_path / "in",
        ledger_txns=rows,
        review_decisions=[fix_decision],
        merchant_rules=make_rule_rows([("ACME", "Groceries", "Necessary")]),
        catalog_rules=make_rule_rows([("^ACME", "Shopping", "Avoidable")]),
    )
    with stopping_at("restated_totals/changes/batch=0"):
        upkeep.apply_rule_change(spark, input_dir, tmp_path)
    changes_df = upkeep.apply_rule_change(spark, input_dir, tmp_path)
    assert column(changes_df, "status", by="source_id") == [
        "relabelled",
        "fixed",
        "own",
        "unchanged",
    ]
    ledger_df = KeyedTable(
        Folder(spark, tmp_path / "relabelled_ledger"), ["origin", "source_id"]
    ).read()
    assert column(ledger_df, "category", by="source_id") == [
        "Shopping",
        "Groceries",
        "Food",
        "Groceries",
    ]
    totals_df = KeyedTable(
        Folder(spark, tmp_path / "restated_totals"), ["ledger_id", "year_month"]
    ).read()
    assert totals_df.select(
        "total_spend", "avoidable_spend", "necessary_spend"
    ).collect() == [(50, 10, 40)]
