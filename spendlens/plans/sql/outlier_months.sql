-- uses: build_monthly_table
SELECT * EXCLUDE (lag_total_spend, lag_avg_transaction, lag_num_transactions, rolling_3m_spend)
FROM build_monthly_table
