-- Every uploaded file with its status and its lines as lists of values, the header first.
WITH texts AS (
    SELECT file_id, ledger_id, regexp_replace(coalesce(csv_text, ''), '^\x{FEFF}', '') AS body
    FROM upload_files
), split AS (
    SELECT *, [
        [
            if(starts_with(field, '"'), replace(field[2:-2], '""', '"'), field)
            FOR field IN regexp_extract_all(line || ',', '((?:"[^"]*")+|[^",]*),', 1)
        ]
        FOR line IN regexp_extract_all(body, '(?:"[^"]*"|[^"\r\n])+')
    ] AS lines
    FROM texts
)
SELECT file_id, ledger_id, lines, CASE
    WHEN regexp_full_match(body, '(\r?\n)*') THEN 'empty'
    WHEN NOT regexp_full_match(body || ',', '((("[^"]*")+|[^",\n]*)(,|\r?\n))*') THEN 'bad_quoting'
    WHEN NOT list_has_all(lines[1], ['date', 'description', 'amount', 'category'])
        THEN 'missing_column'
    WHEN list_max([len(line) FOR line IN lines]) > len(lines[1]) THEN 'too_many_fields'
    ELSE 'accepted' END AS status
FROM split
