-- uses: clean_transactions
SELECT * EXCLUDE (txn_id) FROM clean_transactions
