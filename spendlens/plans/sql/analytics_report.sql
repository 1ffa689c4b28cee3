-- uses: cleaning_audit, enrich_transactions, inefficiency_score, category_summary, spend_type_summary, top_transactions
WITH weekends AS (
    SELECT ledger_id,
        coalesce(sum(amount) FILTER (is_weekend), 0) AS weekend,
        coalesce(sum(amount) FILTER (is_weekend AND spend_type = 'Avoidable'), 0) AS weekend_avoidable,
        sum(amount) AS total
    FROM enrich_transactions GROUP BY ledger_id
)
SELECT ledger_id, invalid_rows, duplicate_rows, clean_rows,
    total_spend, avoidable_spend, inefficiency_pct, verdict,
    category AS top_category, spend_type AS top_spend_type, txn_id AS top_txn_id,
    weekend::DOUBLE AS weekend_spend, weekend_avoidable::DOUBLE AS weekend_avoidable_spend,
    round_even((weekend * 1000000)::DOUBLE / nullif(total * 100, 0)::DOUBLE, 0) / 100 + 0 AS weekend_pct
FROM cleaning_audit
LEFT JOIN inefficiency_score USING (ledger_id)
LEFT JOIN weekends USING (ledger_id)
LEFT JOIN (SELECT ledger_id, category FROM category_summary WHERE spend_rank = 1) USING (ledger_id)
LEFT JOIN (SELECT ledger_id, spend_type FROM spend_type_summary WHERE spend_rank = 1) USING (ledger_id)
LEFT JOIN (SELECT ledger_id, txn_id FROM top_transactions WHERE spend_rank = 1) USING (ledger_id)
