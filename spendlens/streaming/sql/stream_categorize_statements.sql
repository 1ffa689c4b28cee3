-- uses: categorize_statements
SELECT issuer, line_id, ledger_id, txn_date, description, amount, account, category, spend_type
FROM categorize_statements
