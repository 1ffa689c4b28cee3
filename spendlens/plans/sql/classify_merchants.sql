-- uses: union_statements, pattern_matches
SELECT issuer, line_id, ledger_id, description, priority,
    coalesce(category, 'Unclassified') AS category,
    coalesce(spend_type, 'Uncategorized') AS spend_type
FROM union_statements
LEFT JOIN (pattern_matches JOIN merchant_rules USING (rule_pattern)) USING (description)
QUALIFY row_number() OVER (PARTITION BY issuer, line_id ORDER BY priority) = 1
