-- The categories that imply a spend type.
SELECT unnest(['Food', 'Housing', 'Transportation', 'Healthcare', 'Utilities']) AS category,
    'Necessary' AS default_type
UNION ALL
SELECT unnest(['Entertainment', 'Shopping', 'Dining Out', 'Subscriptions', 'Travel']), 'Avoidable'
