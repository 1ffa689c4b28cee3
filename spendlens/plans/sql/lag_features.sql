-- uses: build_monthly_table
SELECT * EXCLUDE (is_outlier_month_std, is_outlier_month, rolling_3m_spend) FROM build_monthly_table
