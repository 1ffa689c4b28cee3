-- uses: enrich_transactions, winning_decisions
SELECT txn_id, ledger_id, txn_date, description, amount,
    coalesce(new_category, category) AS category,
    coalesce(new_spend_type, spend_type) AS spend_type, account, bank_ref, decision_id
FROM enrich_transactions LEFT JOIN winning_decisions USING (txn_id)
WHERE decision IS DISTINCT FROM 'remove'
