SELECT min(txn_id) AS txn_id, * EXCLUDE (txn_id, loaded_at) FROM ledger_txns GROUP BY ALL
