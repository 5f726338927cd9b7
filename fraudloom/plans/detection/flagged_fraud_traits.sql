-- uses: labelled_payments, device_context
WITH names AS (
    SELECT ['international', 'online', 'large_amount', 'high_risk_category', 'vpn',
        'unknown_device']
        AS traits),
shown AS (
    SELECT is_fraud, unnest((SELECT traits FROM names)) AS trait,
        unnest([is_international, channel = 'online', amount > 1000, is_high_risk, any_vpn,
            NOT all_known]) AS shows
    FROM labelled_payments LEFT JOIN device_context USING (txn_id)
    WHERE is_flagged)
SELECT trait, count(*) FILTER (shows AND is_fraud) AS fraud_count,
    count(*) FILTER (shows AND NOT is_fraud) AS false_positive_count,
    fraud_count / nullif(count(*) FILTER (is_fraud), 0) AS fraud_share,
    false_positive_count / nullif(count(*) FILTER (NOT is_fraud), 0) AS false_positive_share,
    fraud_count / nullif(fraud_count + false_positive_count, 0) AS trait_precision
FROM (SELECT unnest(traits) AS trait FROM names) LEFT JOIN shown USING (trait)
GROUP BY trait
