-- uses: classify_merchants, classify_with_catalog, parsed_statements
SELECT used.category AS old_category, used.spend_type AS old_spend_type,
    proposed.category AS new_category, proposed.spend_type AS new_spend_type,
    count(*) AS line_count, count(DISTINCT used.ledger_id) AS ledger_count,
    coalesce(sum(amount), 0)::DOUBLE AS total_amount
FROM classify_merchants AS used
JOIN classify_with_catalog AS proposed USING (issuer, line_id)
JOIN parsed_statements USING (issuer, line_id)
WHERE used.category <> proposed.category OR used.spend_type <> proposed.spend_type
GROUP BY ALL
