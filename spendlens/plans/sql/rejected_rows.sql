-- uses: parsed_ledger
WITH judged AS (
    SELECT txn_id,
        min(txn_id) OVER (PARTITION BY
            ledger_id, txn_date, description, amount, category, spend_type, account, bank_ref
        ) AS first_id,
        CASE WHEN txn_date IS NULL THEN 'bad_date'
            WHEN amount IS NULL THEN 'bad_amount'
            WHEN category IS NULL THEN 'no_category'
            WHEN txn_id > first_id THEN 'duplicate' END AS reason
    FROM parsed_ledger
)
SELECT txn_id, ledger_id, txn_date, description, amount, category, reason,
    CASE WHEN reason = 'duplicate' THEN first_id END AS kept_txn_id
FROM ledger_txns JOIN judged USING (txn_id)
WHERE reason IS NOT NULL
