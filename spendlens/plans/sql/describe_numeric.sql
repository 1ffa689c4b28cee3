-- uses: clean_transactions
SELECT ledger_id, count(*) AS amount_count,
    (sum(amount) * 100)::DOUBLE / (count(*) * 100) AS mean,
    stddev_samp(amount) AS std,
    min(amount)::DOUBLE AS minimum,
    quantile_cont(round(amount::DOUBLE * 100), 0.25) / 100 AS p25,
    quantile_cont(round(amount::DOUBLE * 100), 0.5) / 100 AS p50,
    quantile_cont(round(amount::DOUBLE * 100), 0.75) / 100 AS p75,
    max(amount)::DOUBLE AS maximum
FROM clean_transactions GROUP BY ledger_id
