-- uses: merge_statements_into_ledger, winning_decisions
WITH closed AS (
    SELECT *, coalesce(new_spend_type, spend_type) AS final_type
    FROM merge_statements_into_ledger
    LEFT JOIN winning_decisions ON txn_id = if(origin = 'ledger', source_id, NULL)
    WHERE decision IS DISTINCT FROM 'remove'
)
SELECT ledger_id, date_trunc('month', txn_date)::DATE AS year_month,
    sum(amount)::DOUBLE AS total_spend, count(*) AS num_transactions,
    coalesce(sum(amount) FILTER (final_type = 'Avoidable'), 0)::DOUBLE AS avoidable_spend,
    coalesce(sum(amount) FILTER (final_type = 'Necessary'), 0)::DOUBLE AS necessary_spend,
    count(*) FILTER (origin <> 'ledger') AS added_rows,
    count(*) FILTER (decision = 'fix') AS fixed_rows
FROM closed GROUP BY ALL
