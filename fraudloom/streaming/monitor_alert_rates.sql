-- uses: first_arrivals, stream_score_transactions
WITH hours AS (
    SELECT unnest(generate_series(date_trunc('hour', min(arrived_at)), max(arrived_at),
        INTERVAL 1 HOUR)) AS hour_start
    FROM transaction_topic)
SELECT hour_start, count(txn_id) AS txn_count,
    count(*) FILTER (len(triggered_rules) > 0) AS alert_count,
    alert_count / nullif(txn_count, 0) AS alert_rate,
    CASE WHEN txn_count = 0 THEN 'silent' WHEN alert_rate < 0.005 THEN 'low'
        WHEN alert_rate > 0.15 THEN 'high' ELSE 'ok' END AS status
FROM hours
LEFT JOIN first_arrivals ON date_trunc('hour', arrived_at) = hour_start
LEFT JOIN stream_score_transactions USING (txn_id)
GROUP BY hour_start
