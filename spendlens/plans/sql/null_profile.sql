-- uses: parsed_ledger, clean_transactions
WITH as_read AS (
    SELECT count(CASE WHEN coalesce(COLUMNS(* EXCLUDE (txn_id, ledger_id, loaded_at)), '')
        IN ('', 'NA', 'N/A', 'NULL', 'null', 'NaN', 'None') THEN 1 END)
    FROM ledger_txns
), parsed AS (
    SELECT count(*) - count(COLUMNS(* EXCLUDE (txn_id, ledger_id, loaded_at))) FROM parsed_ledger
), cleaned AS (
    SELECT count(*) - count(COLUMNS(* EXCLUDE (txn_id, ledger_id))) FROM clean_transactions
)
SELECT *
FROM (UNPIVOT as_read ON COLUMNS(*) INTO NAME column_name VALUE raw_nulls)
JOIN (UNPIVOT parsed ON COLUMNS(*) INTO NAME column_name VALUE parsed_nulls) USING (column_name)
JOIN (UNPIVOT cleaned ON COLUMNS(*) INTO NAME column_name VALUE clean_nulls) USING (column_name)
