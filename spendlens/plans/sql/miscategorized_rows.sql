-- uses: clean_transactions
WITH named AS (
    SELECT txn_id, ledger_id, txn_date, description, amount, category,
        trim(regexp_replace(upper(split_part(description, '#', 1)), '[\t-\r\x85\pZ]+', ' ', 'g'))
            AS merchant
    FROM clean_transactions WHERE merchant <> ''
), usual AS (
    SELECT merchant, category AS usual_category,
        count(DISTINCT ledger_id) AS agreeing_ledgers,
        count(*) / (sum(count(*)) OVER (PARTITION BY merchant) + 2) AS confidence
    FROM named WHERE category <> '' GROUP BY merchant, category
)
SELECT named.*, usual_category, agreeing_ledgers
FROM named JOIN usual USING (merchant)
WHERE category <> usual_category AND confidence >= 0.9
