-- uses: labelled_payments
SELECT grouping(merchant_category, channel, country)::INTEGER AS rolled_up,
    merchant_category, channel, country, count(*) AS txn_count,
    count(*) FILTER (is_fraud) AS fraud_count, fraud_count / txn_count AS fraud_rate
FROM labelled_payments
GROUP BY CUBE (merchant_category, channel, country)
HAVING count(*) > 0
