-- uses: unclassified_rows, parsed_statements
SELECT trim(regexp_replace(upper(split_part(line.description, '#', 1)), '[\t-\r\x85\pZ]+', ' ', 'g'))
        AS merchant,
    count(*) AS line_count, count(DISTINCT line.ledger_id) AS ledger_count,
    coalesce(sum(parsed.amount), 0)::DOUBLE AS total_amount,
    row_number() OVER (ORDER BY line_count DESC, merchant) AS merchant_rank
FROM unclassified_rows AS line JOIN parsed_statements AS parsed USING (issuer, line_id)
WHERE merchant <> ''
GROUP BY merchant QUALIFY merchant_rank <= 100
