-- uses: clean_transactions
SELECT *, count(*) OVER alike AS copies, count(DISTINCT bank_ref) OVER alike AS distinct_refs
FROM clean_transactions
WINDOW alike AS (PARTITION BY ledger_id, txn_date, description, amount, category)
QUALIFY txn_id = min(txn_id) OVER alike
