-- uses: ingest_csv_uploads
SELECT ledger_id, category, sum(amount)::DOUBLE AS total_spent, count(*) AS transaction_count,
    max(txn_date) AS last_date
FROM (SELECT DISTINCT * EXCLUDE (file_id, record_no) FROM ingest_csv_uploads)
GROUP BY ledger_id, category
