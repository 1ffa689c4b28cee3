-- uses: classify_merchants, pattern_matches
SELECT issuer, line_id, ledger_id, description,
    CASE WHEN rule_id IS NOT NULL THEN 'own' WHEN line.priority IS NOT NULL THEN 'shared'
        ELSE 'none' END AS rule_source,
    rule_id,
    coalesce(own.priority, line.priority) AS priority,
    coalesce(own.category, line.category) AS category,
    coalesce(own.spend_type, line.spend_type) AS spend_type
FROM classify_merchants AS line
LEFT JOIN (SELECT * FROM pattern_matches JOIN ledger_rules USING (rule_pattern)) AS own
    USING (ledger_id, description)
QUALIFY row_number() OVER (PARTITION BY issuer, line_id ORDER BY own.priority, rule_id) = 1
