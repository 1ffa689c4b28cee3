-- uses: enrich_transactions
SELECT ledger_id, is_weekend, spend_type, sum(amount)::DOUBLE AS total_spend,
    count(*) AS num_transactions,
    round_even((sum(amount) * 1000000)::DOUBLE
        / nullif(sum(sum(amount)) OVER ledger * 100, 0)::DOUBLE, 0) / 100 + 0 AS pct_of_total
FROM enrich_transactions GROUP BY ledger_id, is_weekend, spend_type
WINDOW ledger AS (PARTITION BY ledger_id)
