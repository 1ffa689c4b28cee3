-- uses: dedup_statement_overlaps, clean_transactions
WITH sides AS (
    SELECT *, true AS is_line FROM dedup_statement_overlaps
    UNION ALL BY NAME
    SELECT *, false AS is_line FROM clean_transactions
), numbered AS (
    SELECT *, row_number() OVER (
        PARTITION BY ledger_id, account, txn_date, description, amount, is_line) AS copy_no
    FROM sides
), paired AS (
    SELECT ledger_id, account, txn_date, description, amount, copy_no,
        CASE WHEN count(*) = 2 THEN 'both' WHEN bool_or(is_line) THEN 'line' ELSE 'row' END AS kind
    FROM numbered GROUP BY ALL
)
SELECT ledger_id, account, date_trunc('month', txn_date)::DATE AS year_month,
    count(*) FILTER (kind = 'both') AS matched_rows,
    count(*) FILTER (kind = 'line') AS statement_only_rows,
    count(*) FILTER (kind = 'row') AS ledger_only_rows,
    coalesce(sum(amount) FILTER (kind = 'both'), 0)::DOUBLE AS matched_amount,
    coalesce(sum(amount) FILTER (kind = 'line'), 0)::DOUBLE AS statement_only_amount,
    coalesce(sum(amount) FILTER (kind = 'row'), 0)::DOUBLE AS ledger_only_amount
FROM paired GROUP BY ALL
