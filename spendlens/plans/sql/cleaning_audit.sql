-- uses: rejected_rows
SELECT ledger_id, count(*) AS raw_rows,
    count(*) FILTER (reason <> 'duplicate') AS invalid_rows,
    count(*) FILTER (reason = 'duplicate') AS duplicate_rows,
    count(*) FILTER (reason IS NULL) AS clean_rows
FROM ledger_txns LEFT JOIN rejected_rows USING (txn_id, ledger_id)
GROUP BY ledger_id
