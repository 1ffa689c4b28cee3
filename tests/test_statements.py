"""Tests for statement deduplication and ledger reconciliation, using hand-computed cases."""

from datetime import date, datetime

import pytest

from spendlens.operators import suggestions
from spendlens.plans import cards
from tests.support import raw_rows, transactions, write_tables


@pytest.fixture(scope="module")
def data(tmp_path_factory):
    """Write two real coffee purchases (one in the ledger) on original, resent and overlapping statements."""
    coffee, rent = raw_rows(
        {"description": "COFFEE", "amount": "3"},
        {"description": "RENT", "amount": "500"},
    )
    statement_ids = {1: 1, 2: 1, 3: 2, 4: 2, 5: 3}
    lines = [
        coffee
        | {
            "line_id": line_id,
            "statement_id": statement_id,
            "received_at": datetime(2025, 2, 1),
        }
        for line_id, statement_id in statement_ids.items()
    ]
    return write_tables(
        tmp_path_factory.mktemp("coffee"),
        ledger_txns=[coffee, rent],
        card_a_lines=lines,
    )


def test_dedup_keeps_repeat_purchases_and_drops_resent_lines(spark, data):
    deduplicated_df = cards.dedup_statement_overlaps(spark, data).select(
        "line_id", "statement_count"
    )
    assert sorted(deduplicated_df.collect()) == [(1, 3), (2, 3)]


def test_reconciliation_reports_unmatched_rows_on_both_sides(spark, data):
    assert cards.reconcile_statements(spark, data).collect() == [
        (1, None, date(2025, 1, 1), 1, 1, 1, 3, 3, 500)
    ]


def test_flags_only_labels_that_disagree_with_clear_majority(spark):
    majority_rows = [
        {"ledger_id": ledger_id, "description": f"ACME #{ledger_id}"}
        for ledger_id in range(60)
    ]
    ambiguous_rows = [
        {"description": "KIOSK", "category": category}
        for category in ["Food", "Travel"] * 10
    ]
    flagged_df = suggestions.find_miscategorized_rows(
        transactions(
            spark,
            majority_rows[0] | {"category": "Gas"},
            *majority_rows,
            *ambiguous_rows,
        )
    )
    assert flagged_df.select(
        "txn_id", "usual_category", "agreeing_ledgers"
    ).collect() == [(1, "Food", 60)]
