"""Column names, grouping keys and labels shared across the library."""

from collections.abc import Sequence

Keys = Sequence[str]

PER_LEDGER = ("ledger_id",)
ALL_LEDGERS = ()
LEDGER_MONTH = ("ledger_id", "year_month")

NECESSARY = "Necessary"
AVOIDABLE = "Avoidable"
UNCATEGORIZED = "Uncategorized"
SPEND_TYPES = (NECESSARY, AVOIDABLE, UNCATEGORIZED)

# Fallback category for statement lines that match no rule.
UNCLASSIFIED = "Unclassified"

# Tombstone column that marks a changed row for deletion.
IS_DELETED_COLUMN = "is_deleted"

# Default spend type for categories where it does not depend on the merchant.
DEFAULT_SPEND_TYPES = {
    **dict.fromkeys(
        ["Food", "Housing", "Transportation", "Healthcare", "Utilities"], NECESSARY
    ),
    **dict.fromkeys(
        ["Entertainment", "Shopping", "Dining Out", "Subscriptions", "Travel"],
        AVOIDABLE,
    ),
}

# Bank export fields. Rows in the same ledger that match on all of them are duplicates.
EXPORT_FIELDS = (
    "txn_date",
    "description",
    "amount",
    "category",
    "spend_type",
    "account",
    "bank_ref",
)
TRANSACTION_CONTENT = ("ledger_id", *EXPORT_FIELDS)

# Columns included in transaction listings.
LISTING_COLUMNS = (
    "txn_id",
    "ledger_id",
    "txn_date",
    "description",
    "amount",
    "category",
)
TYPED_LISTING_COLUMNS = (*LISTING_COLUMNS, "spend_type")

# Columns required by summaries and monthly totals.
SPENDING_COLUMNS = ("ledger_id", "txn_date", "amount", "category", "spend_type")
