-- uses: enrich_transactions, category_zscores
SELECT txn_id, ledger_id, txn_date, description, amount, category, spend_type, z_score,
    row_number() OVER (PARTITION BY ledger_id ORDER BY z_score DESC, txn_id) AS z_rank
FROM enrich_transactions JOIN category_zscores USING (txn_id, ledger_id, category, amount)
WHERE z_score > 2
