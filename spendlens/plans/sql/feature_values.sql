-- One row per labelled month and feature, with the feature's place in the list of nine.
-- uses: feature_matrix
SELECT ledger_id, year_month, unnest(range(9)) AS place,
    unnest(['month', 'avg_transaction', 'num_transactions', 'avoidable_spend', 'necessary_spend',
        'weekend_spend', 'lag_avg_transaction', 'lag_num_transactions', 'rolling_3m_spend'
    ]) AS feature,
    unnest([month, avg_transaction, num_transactions, avoidable_spend, necessary_spend,
        weekend_spend, lag_avg_transaction, lag_num_transactions, rolling_3m_spend]) AS x
FROM feature_matrix
