-- uses: categorize_statements
SELECT issuer, line_id, ledger_id, txn_date, description, amount, account
FROM categorize_statements WHERE category = 'Unclassified'
