-- uses: clean_transactions
SELECT txn_id, ledger_id, txn_date, description, amount, category
FROM clean_transactions WHERE amount > 100
