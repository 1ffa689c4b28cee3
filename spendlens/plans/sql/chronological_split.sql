-- uses: build_forecast_dataset
SELECT ledger_id, split, min(year_month) AS first_month, max(year_month) AS last_month,
    count(*) AS months
FROM build_forecast_dataset GROUP BY ledger_id, split
