-- uses: clean_transactions
SELECT ledger_id, category, sum(amount)::DOUBLE AS total_spent,
    (sum(amount) * 100)::DOUBLE / (count(*) * 100) AS average_spent,
    count(*) AS transaction_count
FROM clean_transactions GROUP BY ledger_id, category
