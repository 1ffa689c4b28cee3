-- uses: classify_merchants, pattern_matches
WITH contests AS (
    SELECT merchant_rules.priority, line.priority AS winner, count(*) AS lines
    FROM classify_merchants AS line
    JOIN pattern_matches USING (description) JOIN merchant_rules USING (rule_pattern)
    GROUP BY ALL
)
SELECT priority, category, coalesce(sum(lines), 0)::BIGINT AS matched_lines,
    coalesce(sum(lines) FILTER (winner = priority), 0)::BIGINT AS won_lines,
    CASE WHEN matched_lines = 0 THEN 'unused' WHEN won_lines = 0 THEN 'shadowed'
        ELSE 'active' END AS status,
    first(winner ORDER BY lines DESC, winner) FILTER (winner <> priority) AS shadowed_by
FROM merchant_rules LEFT JOIN contests USING (priority)
GROUP BY priority, category
