-- uses: enrich_transactions
SELECT ledger_id, category, spend_type, sum(amount)::DOUBLE AS total_spend,
    (sum(amount) * 100)::DOUBLE / (count(*) * 100) AS avg_spend,
    count(*) AS num_transactions,
    round_even((sum(amount) * 1000000)::DOUBLE
        / nullif(sum(sum(amount)) OVER ledger * 100, 0)::DOUBLE, 0) / 100 + 0 AS pct_of_total,
    row_number() OVER (ledger ORDER BY sum(amount) DESC, category, spend_type) AS spend_rank
FROM enrich_transactions GROUP BY ledger_id, category, spend_type
WINDOW ledger AS (PARTITION BY ledger_id)
