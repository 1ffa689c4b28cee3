-- uses: parsed_statements
WITH counted AS (
    SELECT *, count(*) OVER (
        PARTITION BY issuer, ledger_id, account, txn_date, description, amount, statement_id) AS held
    FROM parsed_statements WHERE txn_date IS NOT NULL AND amount IS NOT NULL
)
SELECT * EXCLUDE (held), count(DISTINCT statement_id) OVER alike AS statement_count
FROM counted
WINDOW alike AS (PARTITION BY issuer, ledger_id, account, txn_date, description, amount)
QUALIFY rank() OVER (alike ORDER BY held DESC, statement_id) = 1
