-- The decision that counts for each ledger row, with null for a value that it does not give.
WITH latest AS (
    SELECT txn_id, decision_id, decision,
        CASE WHEN regexp_matches(COLUMNS('category|spend_type'), '[^\t-\r\x85\pZ]')
            AND COLUMNS('category|spend_type') NOT IN
                ('', 'NA', 'N/A', 'NULL', 'null', 'NaN', 'None')
            THEN COLUMNS('category|spend_type') END
    FROM review_decisions WHERE decision IN ('fix', 'remove')
    QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY decided_at DESC, decision_id DESC) = 1
), stripped AS (
    SELECT * REPLACE (
        regexp_replace(category, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS category)
    FROM latest
)
SELECT txn_id, decision_id, decision, spend_type AS new_spend_type,
    array_to_string([
        upper(word[1]) || lower(word[2:]) FOR word IN regexp_extract_all(category, '\pL+|\PL')
    ], '') AS new_category
FROM stripped
