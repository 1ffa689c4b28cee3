-- uses: parsed_uploads, statement_records
SELECT * FROM statement_records
WHERE file_id IN (SELECT file_id FROM parsed_uploads WHERE status = 'accepted')
