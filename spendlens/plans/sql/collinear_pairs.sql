-- uses: feature_values
SELECT ledger_id, a.feature AS feature_a, b.feature AS feature_b,
    CASE WHEN count(DISTINCT a.x) > 1 AND count(DISTINCT b.x) > 1
        THEN round_even(round(corr(a.x, b.x) * 100, 9), 0) / 100 + 0 END AS correlation
FROM feature_values AS a JOIN feature_values AS b USING (ledger_id, year_month)
WHERE a.place < b.place
GROUP BY ledger_id, feature_a, feature_b HAVING abs(correlation) > 0.85
