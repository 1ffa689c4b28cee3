WITH stripped AS (
    SELECT txn_id, ledger_id, txn_date AS raw_date,
        regexp_replace(txn_date, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS written
    FROM ledger_txns
), shaped AS (
    SELECT *, CASE
        WHEN regexp_matches(written, '0000') THEN NULL
        WHEN regexp_full_match(written, '\d{4}-\d\d?-\d\d?') THEN 1
        WHEN regexp_full_match(written, '\d{4}-\d\d?-\d\d? ([01]\d|2[0-3]):[0-5]\d:[0-5]\d') THEN 2
        WHEN regexp_full_match(written, '\d\d?/\d\d?/\d{4}') THEN 3
    END AS shape
    FROM stripped
)
SELECT txn_id, ledger_id, raw_date,
    CASE WHEN shape IS NOT NULL
        THEN try_strptime(written, ['%Y-%m-%d', '%Y-%m-%d %H:%M:%S', '%m/%d/%Y']) END AS parsed_at,
    CASE WHEN parsed_at IS NOT NULL THEN shape END AS format_no
FROM shaped
