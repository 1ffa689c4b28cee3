-- uses: clean_transactions
WITH RECURSIVE passes AS (
    SELECT txn_id, ledger_id, txn_date, description, amount, category,
        0 AS round_no, 0::DOUBLE AS z_score, 0::BIGINT AS group_rows
    FROM clean_transactions
    UNION ALL
    SELECT txn_id, ledger_id, txn_date, description, amount, category, round_no + 1,
        round_even(round(10000 * (amount - avg(amount) OVER peers)
            / nullif(stddev_samp(round(amount::DOUBLE * 100)) OVER peers, 0), 7), 0) / 100 AS z_score,
        count(*) OVER peers
    FROM (
        SELECT * FROM passes
        QUALIFY z_score <= 3
            AND (round_no = 0 OR max(z_score) OVER (PARTITION BY ledger_id, category) > 3)
    )
    WINDOW peers AS (PARTITION BY ledger_id, category)
)
SELECT * FROM passes WHERE z_score > 3
