-- Each transaction once, with standardized codes, its class and whether it was flagged.
SELECT * REPLACE (
        upper(trim(currency, ' ')) AS currency,
        lower(trim(merchant_category, ' ')) AS merchant_category,
        upper(trim(country, ' ')) AS country,
        lower(trim(channel, ' ')) AS channel),
    coalesce(lower(trim(merchant_category, ' '))
        IN ('luxury_goods', 'gambling', 'digital_goods', 'money_transfer', 'jewelry'), false)
        AS is_high_risk,
    EXISTS (FROM fraud_reports r
        WHERE r.txn_id = t.txn_id AND lower(trim(r.resolution, ' ')) = 'confirmed_fraud')
            AS is_fraud,
    EXISTS (FROM review_flags f WHERE f.txn_id = t.txn_id) AS is_flagged
FROM (SELECT DISTINCT * FROM card_transactions) t
