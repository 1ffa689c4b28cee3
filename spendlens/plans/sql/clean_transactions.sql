-- uses: drop_invalid
SELECT min(txn_id) AS txn_id, * EXCLUDE (txn_id, loaded_at) FROM drop_invalid GROUP BY ALL
