-- uses: parsed_ledger
SELECT txn_id, ledger_id, description, category FROM parsed_ledger
