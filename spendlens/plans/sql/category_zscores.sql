-- uses: clean_transactions
SELECT txn_id, ledger_id, category, amount,
    (sum(amount) OVER peers * 100)::DOUBLE / (count(*) OVER peers * 100) AS cat_mean,
    coalesce(stddev_samp(round(amount::DOUBLE * 100)) OVER peers / 100, 1) AS cat_std,
    round_even(round((amount - cat_mean) / nullif(cat_std, 0) * 100, 7), 0) / 100 + 0 AS z_score
FROM clean_transactions
WINDOW peers AS (PARTITION BY ledger_id, category)
