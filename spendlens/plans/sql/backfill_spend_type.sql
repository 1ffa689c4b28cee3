-- uses: enrich_transactions
SELECT txn_id, ledger_id, category, spend_type FROM enrich_transactions
