-- uses: feature_matrix
SELECT *,
    if(row_number() OVER (ledger ORDER BY year_month DESC) <= (count(*) OVER ledger + 4) // 5,
        'test', 'train') AS split
FROM feature_matrix
WINDOW ledger AS (PARTITION BY ledger_id)
