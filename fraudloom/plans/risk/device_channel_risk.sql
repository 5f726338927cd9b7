-- uses: unique_sessions, labelled_payments
SELECT dimension, dimension_value, count(*) AS unit_count,
    count(*) FILTER (is_fraud) AS fraud_count,
    fraud_count / unit_count AS fraud_rate
FROM (
    SELECT unnest(['device_type', 'os']) AS dimension, unnest([device_type, os]) AS dimension_value,
        is_fraud
    FROM unique_sessions JOIN labelled_payments USING (txn_id)
    UNION ALL
    SELECT 'channel', channel, is_fraud FROM labelled_payments)
GROUP BY dimension, dimension_value
