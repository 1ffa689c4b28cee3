-- uses: monthly_features
WITH months AS (
    SELECT *, max(year_month) OVER (PARTITION BY ledger_id) AS last_month FROM monthly_features
)
SELECT ledger_id, last_month, arg_max(num_transactions, year_month) AS last_count,
    median(num_transactions::DOUBLE) FILTER (year_month < last_month) AS median_count,
    coalesce(last_count < median_count / 2, false) AS is_partial
FROM months GROUP BY ledger_id, last_month
