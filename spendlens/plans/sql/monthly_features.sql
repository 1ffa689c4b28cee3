-- uses: enrich_transactions
SELECT ledger_id, date_trunc('month', txn_date)::DATE AS year_month,
    sum(amount)::DOUBLE AS total_spend,
    (sum(amount) * 100)::DOUBLE / (count(*) * 100) AS avg_transaction,
    count(*) AS num_transactions,
    coalesce(sum(amount) FILTER (spend_type = 'Avoidable'), 0)::DOUBLE AS avoidable_spend,
    coalesce(sum(amount) FILTER (spend_type = 'Necessary'), 0)::DOUBLE AS necessary_spend,
    coalesce(sum(amount) FILTER (is_weekend), 0)::DOUBLE AS weekend_spend,
    month
FROM enrich_transactions GROUP BY ledger_id, year_month, month
