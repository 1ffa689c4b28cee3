-- uses: enrich_transactions
WITH scored AS (
    SELECT txn_id, ledger_id, txn_date, description, amount, category, spend_type,
        round_even(round(10000 * (amount - avg(amount) OVER peers)
            / nullif(stddev_samp(round(amount::DOUBLE * 100)) OVER peers, 0), 7), 0) / 100 AS z_score
    FROM enrich_transactions
    WINDOW peers AS (PARTITION BY category)
)
SELECT *, row_number() OVER (ORDER BY z_score DESC, txn_id) AS z_rank FROM scored WHERE z_score > 2
