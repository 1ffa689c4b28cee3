-- uses: build_monthly_table
SELECT ledger_id, year_month, month, avg_transaction, num_transactions, avoidable_spend,
    necessary_spend, weekend_spend, lag_avg_transaction, lag_num_transactions, rolling_3m_spend,
    lead(total_spend) OVER (PARTITION BY ledger_id ORDER BY year_month) AS next_month_spend
FROM build_monthly_table
QUALIFY next_month_spend IS NOT NULL AND lag_total_spend IS NOT NULL
