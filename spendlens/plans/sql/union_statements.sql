WITH lines AS (
    SELECT 'a' AS issuer, * FROM card_a_lines
    UNION ALL BY NAME
    SELECT 'b' AS issuer, * FROM card_b_lines
)
SELECT issuer, line_id, statement_id, ledger_id,
    CASE WHEN COLUMNS('txn_date|description|amount|account|bank_ref|memo') NOT IN
                ('', 'NA', 'N/A', 'NULL', 'null', 'NaN', 'None')
        THEN COLUMNS('txn_date|description|amount|account|bank_ref|memo') END,
    received_at
FROM lines
