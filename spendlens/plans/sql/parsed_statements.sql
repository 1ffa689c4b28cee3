-- Every statement line with its fields read; what is missing or unreadable is null.
-- uses: union_statements
WITH stripped AS (
    SELECT issuer, line_id, statement_id, ledger_id, account,
        regexp_replace(COLUMNS(['txn_date', 'description', 'amount']),
            '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')
    FROM union_statements
)
SELECT issuer, line_id, statement_id, ledger_id, account,
    CASE WHEN regexp_full_match(txn_date, '\d{4}-\d\d?-\d\d?') AND txn_date NOT LIKE '0000%'
        THEN TRY_CAST(txn_date AS DATE) END AS txn_date,
    description,
    CASE WHEN regexp_full_match(amount, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
        THEN TRY_CAST(amount AS DECIMAL(18, 2)) END AS amount
FROM stripped
