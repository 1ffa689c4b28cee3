-- uses: clean_transactions
SELECT txn_id, ledger_id, txn_date, description, amount, category, amount > 200 AS is_large
FROM clean_transactions
