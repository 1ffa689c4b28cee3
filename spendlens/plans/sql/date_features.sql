-- uses: enrich_transactions
SELECT txn_id, ledger_id, txn_date, year, month, month_name, day, day_of_week, day_name, is_weekend
FROM enrich_transactions
