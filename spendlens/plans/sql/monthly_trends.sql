-- uses: build_monthly_table
WITH figures AS (
    SELECT ledger_id,
        strftime(first(year_month ORDER BY cents DESC, year_month), '%Y-%m') AS highest_month,
        max(total_spend) AS highest_spend,
        strftime(first(year_month ORDER BY cents, year_month), '%Y-%m') AS lowest_month,
        min(total_spend) AS lowest_spend,
        list(cents ORDER BY year_month DESC)[1:3] AS recent,
        avg(cents) AS mean_cents, median(cents) AS median_cents
    FROM (SELECT *, round(total_spend * 100) AS cents FROM build_monthly_table)
    GROUP BY ledger_id
)
SELECT ledger_id, highest_month, highest_spend, lowest_month, lowest_spend,
    CASE WHEN len(recent) = 1 THEN 'STABLE'
        WHEN 10 * recent[1] > 11 * recent[-1] THEN 'INCREASING'
        WHEN 10 * recent[1] < 9 * recent[-1] THEN 'DECREASING'
        ELSE 'STABLE' END AS recent_trend,
    round_even(1000 * (recent[1] - recent[2]) / nullif(recent[2], 0), 0) / 10 + 0 AS mom_change_pct,
    round_even(mean_cents, 0) / 100 + 0 AS avg_monthly_spend,
    round_even(median_cents, 0) / 100 + 0 AS median_monthly_spend
FROM figures
