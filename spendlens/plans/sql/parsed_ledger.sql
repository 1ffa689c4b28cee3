-- Every ledger row with its fields read; what is missing or unreadable is null.
WITH present AS (
    SELECT txn_id, ledger_id, loaded_at,
        CASE WHEN COLUMNS(* EXCLUDE (txn_id, ledger_id, loaded_at)) NOT IN
                ('', 'NA', 'N/A', 'NULL', 'null', 'NaN', 'None')
            THEN COLUMNS(* EXCLUDE (txn_id, ledger_id, loaded_at)) END
    FROM ledger_txns
), stripped AS (
    SELECT txn_id, ledger_id, loaded_at, spend_type, account, bank_ref,
        regexp_replace(COLUMNS(['txn_date', 'description', 'amount', 'category']),
            '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')
    FROM present
)
SELECT txn_id, ledger_id,
    CASE WHEN regexp_full_match(txn_date, '\d{4}-\d\d?-\d\d?') AND txn_date NOT LIKE '0000%'
        THEN TRY_CAST(txn_date AS DATE) END AS txn_date,
    description,
    CASE WHEN regexp_full_match(amount, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
        THEN TRY_CAST(amount AS DECIMAL(18, 2)) END AS amount,
    array_to_string([
        upper(word[1]) || lower(word[2:]) FOR word IN regexp_extract_all(category, '\pL+|\PL')
    ], '') AS category,
    spend_type, account, bank_ref, loaded_at
FROM stripped
