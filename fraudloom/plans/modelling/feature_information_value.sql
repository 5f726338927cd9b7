-- uses: labelled_payments, card_profiles, device_context
WITH bucketed AS (
    SELECT is_fraud,
        unnest(['channel', 'merchant_category', 'income_bracket', 'amount', 'is_international',
            'any_vpn', 'all_known']) AS feature,
        unnest([channel, merchant_category, income_bracket,
            CASE WHEN amount < 10 THEN 'small' WHEN amount < 500 THEN 'medium'
                WHEN amount >= 500 THEN 'large' END,
            is_international::VARCHAR, any_vpn::VARCHAR, all_known::VARCHAR]) AS bucket
    FROM labelled_payments
    LEFT JOIN card_profiles USING (card_id)
    LEFT JOIN device_context USING (txn_id)),
shares AS (
    SELECT *, (fraud_count + 0.5) / (sum(fraud_count) OVER w + 0.5 * count(*) OVER w) AS f,
        (other_count + 0.5) / (sum(other_count) OVER w + 0.5 * count(*) OVER w) AS g
    FROM (
        SELECT feature, bucket, count(*) FILTER (is_fraud) AS fraud_count,
            count(*) FILTER (NOT is_fraud) AS other_count
        FROM bucketed
        GROUP BY ALL)
    WINDOW w AS (PARTITION BY feature))
SELECT * EXCLUDE (f, g), ln(f / g) AS weight_of_evidence,
    sum((f - g) * ln(f / g)) OVER (PARTITION BY feature) AS information_value
FROM shares
