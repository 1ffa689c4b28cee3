-- uses: enrich_transactions
SELECT ledger_id, sum(amount)::DOUBLE AS total_spend,
    coalesce(sum(amount) FILTER (spend_type = 'Necessary'), 0)::DOUBLE AS necessary_spend,
    coalesce(sum(amount) FILTER (spend_type = 'Avoidable'), 0)::DOUBLE AS avoidable_spend,
    CASE WHEN total_spend > 0 THEN
        round_even(10000 * round(avoidable_spend * 100) / round(total_spend * 100), 0) / 100 + 0
    END AS inefficiency_pct,
    CASE WHEN inefficiency_pct > 40 THEN 'HIGH' WHEN inefficiency_pct > 20 THEN 'MODERATE'
        WHEN inefficiency_pct <= 20 THEN 'LOW' END AS verdict
FROM enrich_transactions GROUP BY ledger_id
