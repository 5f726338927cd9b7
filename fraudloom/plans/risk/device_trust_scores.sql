-- uses: device_fraud_history, unique_sessions, labelled_payments
SELECT session_id, txn_id, has_fraud_history,
    100 - if(NOT is_known_device, 40, 0) - if(is_vpn, 30, 0) - if(has_fraud_history, 20, 0)
        - if(login_attempt_count >= 4, 10, 0) AS trust_score
FROM (
    SELECT *, prior_frauds * count(*) OVER () > prior_uses * count(*) FILTER (is_fraud) OVER ()
        AS has_fraud_history
    FROM device_fraud_history
    JOIN unique_sessions USING (session_id, txn_id)
    JOIN labelled_payments USING (txn_id))
