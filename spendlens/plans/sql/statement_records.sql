-- The records of the uploaded files that are sound apart from, perhaps, lacking a category column.
-- uses: parsed_uploads
WITH records AS (
    SELECT file_id, ledger_id, lines[1] AS names,
        unnest(lines[2:]) AS written, unnest(range(1, len(lines)))::INT AS record_no
    FROM parsed_uploads
    WHERE status IN ('accepted', 'missing_column')
        AND list_has_all(lines[1], ['date', 'description', 'amount'])
        AND list_max([len(line) FOR line IN lines]) = len(lines[1])
), present AS (
    SELECT *, [
        if(field IN ('', 'NA', 'N/A', 'NULL', 'null', 'NaN', 'None'), NULL, field)
        FOR field IN written
    ] AS fields
    FROM records
)
SELECT file_id, record_no, ledger_id,
    fields[list_position(names, 'date')] AS txn_date,
    fields[list_position(names, 'description')] AS description,
    fields[list_position(names, 'amount')] AS amount,
    fields[list_position(names, 'category')] AS category,
    fields[list_position(names, 'spend_type')] AS spend_type,
    fields[list_position(names, 'account')] AS account,
    fields[list_position(names, 'bank_ref')] AS bank_ref
FROM present
