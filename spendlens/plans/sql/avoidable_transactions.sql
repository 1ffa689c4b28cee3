-- uses: enrich_transactions
SELECT txn_id, ledger_id, txn_date, description, amount, category,
    row_number() OVER (PARTITION BY ledger_id ORDER BY amount DESC, txn_id) AS spend_rank
FROM enrich_transactions WHERE spend_type = 'Avoidable'
