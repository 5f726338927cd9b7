-- uses: labelled_payments
SELECT txn_time::DATE AS txn_date, count(*) AS txn_count, count(*) FILTER (is_fraud) AS fraud_count,
    fraud_count / txn_count AS fraud_rate,
    CASE WHEN fraud_rate < 0.005 THEN 'low' WHEN fraud_rate > 0.05 THEN 'high' ELSE 'ok' END
        AS status
FROM labelled_payments
WHERE txn_time IS NOT NULL
GROUP BY txn_date
