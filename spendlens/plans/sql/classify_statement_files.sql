-- uses: statement_records, pattern_matches
SELECT file_id, record_no, ledger_id, txn_date, description, amount, account, bank_ref,
    record.category AS given_category, record.spend_type AS given_spend_type,
    coalesce(rule.category, 'Unclassified') AS category,
    coalesce(rule.spend_type, 'Uncategorized') AS spend_type
FROM statement_records AS record
LEFT JOIN (pattern_matches JOIN merchant_rules AS rule USING (rule_pattern)) USING (description)
QUALIFY row_number() OVER (PARTITION BY file_id, record_no ORDER BY priority) = 1
