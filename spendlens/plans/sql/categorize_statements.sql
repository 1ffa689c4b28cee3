-- uses: union_statements, classify_merchants
SELECT union_statements.*, category, spend_type
FROM union_statements JOIN classify_merchants USING (issuer, line_id)
