-- uses: merge_statements_into_ledger, winning_decisions, pattern_matches
WITH by_old AS (
    SELECT description, arg_min([category, spend_type], priority) AS old_labels
    FROM pattern_matches JOIN merchant_rules USING (rule_pattern) GROUP BY description
), by_new AS (
    SELECT description, arg_min([category, spend_type], priority) AS new_labels
    FROM pattern_matches JOIN catalog_rules USING (rule_pattern) GROUP BY description
), decided AS (
    SELECT origin, source_id, ledger_id, txn_date, description, amount, new_labels,
        [coalesce(new_category, category), coalesce(new_spend_type, spend_type)] AS labels,
        CASE WHEN decision = 'fix' THEN 'fixed'
            WHEN labels <> coalesce(old_labels, ['Unclassified', 'Uncategorized']) THEN 'own'
            WHEN labels <> new_labels THEN 'relabelled'
            ELSE 'unchanged' END AS status
    FROM merge_statements_into_ledger
    LEFT JOIN winning_decisions ON txn_id = if(origin = 'ledger', source_id, NULL)
    LEFT JOIN by_old USING (description)
    LEFT JOIN by_new USING (description)
    WHERE decision IS DISTINCT FROM 'remove'
)
SELECT origin, source_id, ledger_id, txn_date, description, amount,
    labels[1] AS old_category, labels[2] AS old_spend_type,
    if(status = 'relabelled', new_labels, labels)[1] AS category,
    if(status = 'relabelled', new_labels, labels)[2] AS spend_type,
    status
FROM decided
