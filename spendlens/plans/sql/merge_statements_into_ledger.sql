-- uses: enrich_transactions, dedup_statement_overlaps, classify_merchants
WITH sides AS (
    SELECT 'ledger' AS origin, txn_id AS source_id, ledger_id, txn_date, description, amount,
        category, spend_type, account
    FROM enrich_transactions
    UNION ALL
    SELECT issuer, line_id, line.ledger_id, txn_date, line.description, amount,
        category, spend_type, account
    FROM dedup_statement_overlaps AS line JOIN classify_merchants USING (issuer, line_id)
)
SELECT * FROM sides
WINDOW purchase AS (PARTITION BY ledger_id, account, txn_date, description, amount)
QUALIFY origin = 'ledger'
    OR row_number() OVER (purchase ORDER BY origin, source_id)
        > count(*) FILTER (origin = 'ledger') OVER purchase
