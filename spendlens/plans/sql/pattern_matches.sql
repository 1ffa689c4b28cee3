-- Every description with every rule pattern that matches it. DuckDB has neither lookahead nor a
-- Unicode \b or \w, so these are spelt out, for alternatives that have them only at their ends.
-- uses: union_statements, parsed_statements, statement_records, clean_transactions
WITH alternatives AS (
    SELECT rule_pattern, unnest(string_split(rule_pattern, '|')) AS alternative
    FROM (
        SELECT rule_pattern FROM merchant_rules
        UNION SELECT rule_pattern FROM catalog_rules
        UNION SELECT rule_pattern FROM ledger_rules
    )
), spelt_out AS (
    SELECT rule_pattern,
        lower(regexp_extract(regexp_replace(alternative, '\(.*|\\.|.\?', ' ', 'g'), '\pL{3,}'))
            AS needed,
        regexp_replace(regexp_replace(replace(alternative, '\w', '[\pL\pN_]'),
            '^\\b', '(?:^|[^\\pL\\pN_])'), '\\b$', '(?:$|[^\\pL\\pN_])') AS pattern,
        split_part(pattern, '(?!', 1) AS wanted
    FROM alternatives
), descriptions AS (
    SELECT description FROM union_statements
    UNION SELECT description FROM parsed_statements
    UNION SELECT description FROM statement_records
    UNION SELECT description FROM clean_transactions
), candidates AS MATERIALIZED (
    SELECT * FROM (SELECT description, lower(description) AS lowered FROM descriptions)
    JOIN spelt_out ON contains(lowered, needed)
)
SELECT DISTINCT description, rule_pattern FROM candidates
WHERE CASE WHEN wanted = pattern THEN regexp_matches(description, '(?i)' || pattern)
    ELSE len(regexp_extract_all(description, '(?i)' || wanted))
        > len(regexp_extract_all(description, '(?i)' || replace(pattern, '(?!', '(?:'))) END
