-- uses: drop_partial_month
SELECT * EXCLUDE (cents),
    coalesce(round(cents - avg(cents) OVER ledger - 2 * stddev_samp(cents) OVER ledger, 7) > 0, false)
        AS is_outlier_month_std,
    cents > 1.5 * median(cents) OVER ledger AS is_outlier_month,
    lag(total_spend) OVER in_order AS lag_total_spend,
    lag(avg_transaction) OVER in_order AS lag_avg_transaction,
    lag(num_transactions) OVER in_order AS lag_num_transactions,
    round_even(avg(cents) OVER (in_order ROWS 2 PRECEDING), 0) / 100 + 0 AS rolling_3m_spend
FROM (SELECT *, round(total_spend * 100) AS cents FROM drop_partial_month)
WINDOW ledger AS (PARTITION BY ledger_id), in_order AS (PARTITION BY ledger_id ORDER BY year_month)
