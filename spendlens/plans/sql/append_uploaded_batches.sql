-- uses: clean_transactions, ingest_csv_uploads, default_spend_types
WITH offered AS (
    SELECT 'ledger' AS origin, txn_id AS source_id, 0 AS record_no, * FROM clean_transactions
    UNION ALL BY NAME
    SELECT 'upload' AS origin, file_id AS source_id, received_at, ingest_csv_uploads.*
    FROM ingest_csv_uploads JOIN upload_files USING (file_id)
), kept AS (
    SELECT * FROM offered
    QUALIFY row_number() OVER (
        PARTITION BY ledger_id, txn_date, description, amount, category, spend_type, account, bank_ref
        ORDER BY origin, received_at, source_id, record_no) = 1
)
SELECT origin, source_id, record_no, ledger_id, txn_date, description, amount, category,
    CASE WHEN regexp_matches(spend_type, '[^\t-\r\x85\pZ]') THEN spend_type
        ELSE coalesce(default_type, 'Uncategorized') END AS spend_type,
    account, bank_ref
FROM kept LEFT JOIN default_spend_types USING (category)
