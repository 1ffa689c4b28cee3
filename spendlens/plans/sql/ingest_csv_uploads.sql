-- uses: parsed_records
SELECT * REPLACE (min(record_no) AS record_no),
    year(txn_date)::INT AS year, month(txn_date)::INT AS month, day(txn_date)::INT AS day,
    (isodow(txn_date) - 1)::INT AS day_of_week, isodow(txn_date) >= 6 AS is_weekend
FROM parsed_records
WHERE txn_date IS NOT NULL AND amount IS NOT NULL AND category IS NOT NULL
GROUP BY ALL
