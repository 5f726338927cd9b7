-- uses: placed_payments, amount_deviation, unusual_hour_flags, unique_reports
WITH marked AS (
    SELECT txn_id, t.card_id, is_fraud, amount_ratio > 3 AS high_amount,
        is_unusual_hour AS unusual_hour,
        txn_time > min(txn_time) OVER (PARTITION BY t.card_id) AS has_past,
        has_past AND country IS NOT NULL
            AND txn_time = min(txn_time) OVER (PARTITION BY t.card_id, country) AS new_country,
        has_past AND merchant_category IS NOT NULL
            AND txn_time = min(txn_time) OVER (PARTITION BY t.card_id, merchant_category)
            AS new_category,
        txn_id IN (SELECT txn_id FROM device_fingerprints WHERE NOT is_known_device)
            AS unknown_device,
        txn_id IN (SELECT txn_id FROM device_fingerprints WHERE login_attempt_count >= 4)
            AS many_logins
    FROM placed_payments t
    JOIN amount_deviation USING (txn_id) JOIN unusual_hour_flags USING (txn_id)),
signals AS (
    SELECT txn_id, card_id, is_fraud,
        unnest(['high_amount', 'unusual_hour', 'new_country', 'new_category', 'unknown_device',
            'many_logins']) AS signal,
        (unnest([high_amount, unusual_hour, new_country, new_category, unknown_device,
            many_logins]) IS TRUE)::INTEGER AS shown
    FROM marked),
frauds AS (
    FROM signals
    JOIN (SELECT DISTINCT txn_id, fraud_type FROM unique_reports
        WHERE resolution = 'confirmed_fraud') USING (txn_id)),
normal AS (
    SELECT fraud_type, signal, count(*) AS payments, avg(shown) AS normal_share
    FROM signals JOIN (SELECT DISTINCT card_id, fraud_type FROM frauds) USING (card_id)
    WHERE NOT is_fraud
    GROUP BY ALL)
SELECT f.*, coalesce(payments, 0) AS normal_count, normal_share,
    fraud_share / nullif(normal_share, 0) AS lift
FROM (
    SELECT fraud_type, signal, count(*) AS fraud_count, avg(shown) AS fraud_share FROM frauds
    GROUP BY ALL) f
LEFT JOIN normal n ON n.signal = f.signal AND n.fraud_type IS NOT DISTINCT FROM f.fraud_type
