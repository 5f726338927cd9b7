-- uses: labelled_payments
WITH days AS (
    SELECT merchant_id, txn_time::DATE AS txn_date, count(*) AS txn_count,
        count(*) FILTER (is_fraud) AS fraud_count, avg(amount) AS ticket
    FROM labelled_payments
    WHERE merchant_id IS NOT NULL AND txn_time IS NOT NULL
    GROUP BY ALL)
SELECT merchant_id, txn_date, txn_count, fraud_count, fraud_count / txn_count AS fraud_rate,
    earlier / seen AS usual_count,
    if(avg_transaction_amount > 0, ticket / avg_transaction_amount, NULL) AS ticket_ratio
FROM (
    SELECT *,
        (SELECT coalesce(sum(txn_count), 0) FROM days e WHERE e.merchant_id = d.merchant_id
            AND d.txn_date - e.txn_date BETWEEN 1 AND 28) AS earlier,
        least(28, txn_date - min(txn_date) OVER (PARTITION BY merchant_id)) AS seen
    FROM days d)
LEFT JOIN merchant_directory USING (merchant_id)
WHERE txn_count >= 5 AND txn_count * seen > earlier * 5
