-- uses: drop_invalid
WITH kept AS (
    SELECT * FROM drop_invalid
    QUALIFY row_number() OVER (
        PARTITION BY ledger_id, txn_date, description, amount, category, spend_type, account, bank_ref
        ORDER BY loaded_at, txn_id) = 1
), scored AS (
    SELECT txn_id, ledger_id, txn_date, description, amount, category, loaded_at,
        count(*) OVER peers AS history_rows,
        round_even(round(10000 * (amount - avg(amount) OVER peers)
            / nullif(stddev_samp(round(amount::DOUBLE * 100)) OVER peers, 0), 7), 0) / 100 AS z_score
    FROM kept
    WINDOW peers AS (PARTITION BY ledger_id, category ORDER BY loaded_at
        RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING)
)
SELECT * FROM scored WHERE z_score > 2
