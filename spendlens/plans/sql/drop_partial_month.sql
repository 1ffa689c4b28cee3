-- uses: monthly_features, partial_month_check
SELECT monthly_features.*
FROM monthly_features JOIN partial_month_check USING (ledger_id)
WHERE NOT (is_partial AND year_month = last_month)
