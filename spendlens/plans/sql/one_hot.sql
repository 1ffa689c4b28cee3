-- uses: enrich_transactions
WITH encoded AS (
    SELECT *, (SELECT list(DISTINCT category ORDER BY category) FROM enrich_transactions) AS levels
    FROM enrich_transactions
)
SELECT txn_id, ledger_id, category, 'cat_' || category AS cat_column,
    [(entry = category)::INT FOR entry IN levels] AS cat_flags,
    (day_of_week = 0)::INT AS dow_0, (day_of_week = 1)::INT AS dow_1,
    (day_of_week = 2)::INT AS dow_2, (day_of_week = 3)::INT AS dow_3,
    (day_of_week = 4)::INT AS dow_4, (day_of_week = 5)::INT AS dow_5,
    (day_of_week = 6)::INT AS dow_6
FROM encoded
