-- uses: device_fraud_history, labelled_payments, confirmation_times
WITH timed AS (SELECT * FROM device_fraud_history JOIN labelled_payments USING (txn_id)),
reported AS (SELECT * FROM timed JOIN confirmation_times USING (txn_id))
SELECT *, known_frauds / nullif(prior_uses, 0) AS known_fraud_rate
FROM (
    SELECT session_id, txn_id, device_type, os, browser, prior_uses,
        (SELECT count(*) FROM reported r
            WHERE r.device_type IS NOT DISTINCT FROM s.device_type
                AND r.os IS NOT DISTINCT FROM s.os AND r.browser IS NOT DISTINCT FROM s.browser
                AND r.txn_time < s.txn_time AND r.reported_at < s.txn_time) AS known_frauds
    FROM timed s)
