-- uses: drop_partial_month, build_monthly_table
SELECT drop_partial_month.*, rolling_3m_spend
FROM drop_partial_month JOIN build_monthly_table USING (ledger_id, year_month)
