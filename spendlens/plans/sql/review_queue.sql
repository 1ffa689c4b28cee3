-- uses: categorize_statements
SELECT issuer, line_id, ledger_id, txn_date, description, amount, category, account
FROM categorize_statements WHERE spend_type = 'Uncategorized'
