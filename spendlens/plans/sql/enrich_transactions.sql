-- uses: clean_transactions, default_spend_types
SELECT txn_id, ledger_id, txn_date, description, amount, category,
    CASE WHEN regexp_matches(spend_type, '[^\t-\r\x85\pZ]') THEN spend_type
        ELSE coalesce(default_type, 'Uncategorized') END AS spend_type,
    account, bank_ref,
    year(txn_date)::INT AS year,
    month(txn_date)::INT AS month,
    monthname(txn_date) AS month_name,
    day(txn_date)::INT AS day,
    (isodow(txn_date) - 1)::INT AS day_of_week,
    dayname(txn_date) AS day_name,
    isodow(txn_date) >= 6 AS is_weekend
FROM clean_transactions LEFT JOIN default_spend_types USING (category)
