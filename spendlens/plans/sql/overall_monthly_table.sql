-- uses: overall_monthly_features
WITH earlier AS (
    SELECT * FROM overall_monthly_features QUALIFY year_month < max(year_month) OVER ()
), complete AS (
    SELECT *, round(total_spend * 100) AS cents FROM overall_monthly_features
    WHERE year_month IN (SELECT year_month FROM earlier)
        OR num_transactions >= (SELECT coalesce(median(num_transactions) / 2, 0) FROM earlier)
)
SELECT * EXCLUDE (cents),
    coalesce(round(cents - avg(cents) OVER ledger - 2 * stddev_samp(cents) OVER ledger, 7) > 0, false)
        AS is_outlier_month_std,
    cents > 1.5 * median(cents) OVER ledger AS is_outlier_month,
    lag(total_spend) OVER in_order AS lag_total_spend,
    lag(avg_transaction) OVER in_order AS lag_avg_transaction,
    lag(num_transactions) OVER in_order AS lag_num_transactions,
    round_even(avg(cents) OVER (in_order ROWS 2 PRECEDING), 0) / 100 + 0 AS rolling_3m_spend
FROM complete
WINDOW ledger AS (), in_order AS (ORDER BY year_month)
