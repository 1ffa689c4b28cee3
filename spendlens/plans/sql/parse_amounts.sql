-- uses: parsed_ledger
SELECT txn_id, raw.ledger_id, raw.amount AS raw_amount, parsed.amount
FROM ledger_txns AS raw JOIN parsed_ledger AS parsed USING (txn_id)
