-- uses: clean_transactions, default_spend_types
WITH judged AS (
    SELECT *, CASE
        WHEN spend_type NOT IN ('Necessary', 'Avoidable', 'Uncategorized') THEN 'unknown_type'
        WHEN spend_type <> default_type THEN 'override' END AS issue
    FROM clean_transactions LEFT JOIN default_spend_types USING (category)
    WHERE regexp_matches(spend_type, '[^\t-\r\x85\pZ]')
)
SELECT ledger_id, category, spend_type, coalesce(default_type, 'Uncategorized') AS default_type,
    issue, count(*) AS num_transactions, sum(amount)::DOUBLE AS total_spend
FROM judged WHERE issue IS NOT NULL GROUP BY ALL
