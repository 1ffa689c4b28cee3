-- uses: parsed_uploads, parsed_records, ingest_csv_uploads
WITH counts AS (
    SELECT file_id, count(record_no) AS raw_rows,
        count(record_no) FILTER (txn_date IS NULL OR amount IS NULL OR category IS NULL)
            AS invalid_rows,
        count(is_kept) AS clean_rows
    FROM parsed_uploads
    LEFT JOIN parsed_records USING (file_id)
    LEFT JOIN (SELECT file_id, record_no, true AS is_kept FROM ingest_csv_uploads)
        USING (file_id, record_no)
    WHERE status = 'accepted' GROUP BY file_id
)
SELECT file_id, ledger_id, status, raw_rows, invalid_rows,
    raw_rows - invalid_rows - clean_rows AS duplicate_rows, clean_rows
FROM parsed_uploads LEFT JOIN counts USING (file_id)
