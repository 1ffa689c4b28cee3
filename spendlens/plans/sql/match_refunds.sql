-- uses: clean_transactions
SELECT refund.txn_id, refund.ledger_id, refund.txn_date, refund.description, refund.amount,
    refund.category, purchase.txn_id AS purchase_txn_id, purchase.txn_date AS purchase_date,
    (refund.txn_date - purchase.txn_date)::INT AS days_between
FROM clean_transactions AS refund
LEFT JOIN clean_transactions AS purchase
    ON purchase.ledger_id = refund.ledger_id AND purchase.description = refund.description
    AND purchase.amount = -refund.amount AND purchase.txn_date <= refund.txn_date
WHERE refund.amount < 0
QUALIFY row_number() OVER (
    PARTITION BY refund.txn_id ORDER BY purchase.txn_date DESC, purchase.txn_id) = 1
