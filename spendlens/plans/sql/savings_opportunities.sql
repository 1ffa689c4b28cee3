-- uses: enrich_transactions
SELECT txn_id, ledger_id, txn_date, description, amount, category, spend_type,
    if(spend_type = 'Avoidable', amount, 0)::DECIMAL(18, 2) AS savings_opportunity,
    row_number() OVER (PARTITION BY ledger_id ORDER BY savings_opportunity DESC, txn_id)
        AS savings_rank
FROM enrich_transactions
