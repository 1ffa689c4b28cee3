-- uses: build_monthly_table
SELECT ledger_id, year_month, total_spend, avoidable_spend,
    CASE WHEN total_spend > 0 THEN
        round_even(10000 * round(avoidable_spend * 100) / round(total_spend * 100), 0) / 100 + 0
    END AS inefficiency_pct,
    CASE WHEN inefficiency_pct > 40 THEN 'HIGH' WHEN inefficiency_pct > 20 THEN 'MODERATE'
        WHEN inefficiency_pct <= 20 THEN 'LOW' END AS verdict,
    lag(inefficiency_pct) OVER in_order AS previous_pct,
    lag(verdict) OVER in_order AS previous_verdict
FROM build_monthly_table
WINDOW in_order AS (PARTITION BY ledger_id ORDER BY year_month)
