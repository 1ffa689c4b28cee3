-- uses: clean_transactions
SELECT ledger_id, count(*) AS transaction_count, sum(amount)::DOUBLE AS total_spent,
    count(DISTINCT category) AS category_count,
    count(*) FILTER (category = 'Food') AS food_count,
    count(*) FILTER (amount > 100) AS over_100_count,
    count(*) FILTER (amount > 200) AS large_count,
    first(txn_id ORDER BY amount DESC, txn_id) AS top_txn_id,
    first(description ORDER BY amount DESC, txn_id) AS top_description,
    max(amount) AS top_amount
FROM clean_transactions GROUP BY ledger_id
