-- uses: enrich_transactions, build_monthly_table
WITH categories AS (
    SELECT ledger_id, date_trunc('month', txn_date)::DATE AS year_month, category,
        sum(amount) AS spend, first(txn_id ORDER BY amount DESC, txn_id) AS top_txn_id,
        max(amount) AS top_amount
    FROM enrich_transactions GROUP BY ALL
), compared AS (
    SELECT *, sum(spend) OVER (PARTITION BY ledger_id, category) AS all_spend,
        count(DISTINCT year_month) OVER (PARTITION BY ledger_id) AS month_count
    FROM categories JOIN build_monthly_table USING (ledger_id, year_month)
)
SELECT ledger_id, year_month, total_spend, category, spend::DOUBLE AS category_spend,
    (all_spend * 100)::DOUBLE / (month_count * 100) AS usual_spend, top_txn_id, top_amount
FROM compared WHERE is_outlier_month
QUALIFY row_number() OVER (
    PARTITION BY ledger_id, year_month ORDER BY spend * month_count - all_spend DESC, category) = 1
