-- uses: unique_sessions, labelled_payments
SELECT session_id, txn_id, device_type, os, browser, count(*) OVER past AS prior_uses,
    count(*) FILTER (is_fraud) OVER past AS prior_frauds,
    prior_frauds / nullif(prior_uses, 0) AS prior_fraud_rate
FROM unique_sessions JOIN labelled_payments USING (txn_id)
WHERE txn_time IS NOT NULL
WINDOW past AS (PARTITION BY device_type, os, browser ORDER BY epoch_us(txn_time)
    RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
