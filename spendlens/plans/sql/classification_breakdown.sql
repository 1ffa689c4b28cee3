-- uses: classify_merchants, parsed_statements
SELECT category, spend_type, count(*) AS line_count, count(amount) AS amount_count,
    coalesce(sum(amount), 0)::DOUBLE AS total_amount,
    row_number() OVER (ORDER BY total_amount DESC, category, spend_type) AS spend_rank
FROM classify_merchants JOIN parsed_statements USING (issuer, line_id)
GROUP BY category, spend_type
