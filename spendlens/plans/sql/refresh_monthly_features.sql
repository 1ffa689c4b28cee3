-- uses: monthly_features, drop_invalid
WITH first_run AS (
    SELECT ledger_id, date_trunc('month', txn_date)::DATE AS year_month, count(*) AS first_count
    FROM (
        SELECT DISTINCT * EXCLUDE (txn_id, loaded_at) FROM drop_invalid
        WHERE loaded_at < TIMESTAMP '2026-04-01'
    )
    GROUP BY ALL
)
SELECT monthly_features.*,
    CASE WHEN first_count IS NULL THEN 'inserted' WHEN num_transactions > first_count THEN 'updated'
        ELSE 'unchanged' END AS refresh_status
FROM monthly_features LEFT JOIN first_run USING (ledger_id, year_month)
