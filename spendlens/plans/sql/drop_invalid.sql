-- uses: parsed_ledger
SELECT * FROM parsed_ledger
WHERE txn_date IS NOT NULL AND amount IS NOT NULL AND category IS NOT NULL
