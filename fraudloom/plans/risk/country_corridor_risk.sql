-- uses: labelled_payments, card_profiles
SELECT home_country, country AS txn_country, home_country <> country AS is_cross_border,
    count(*) AS txn_count, count(*) FILTER (is_fraud) AS fraud_count,
    fraud_count / txn_count AS fraud_rate,
    coalesce(sum(amount) FILTER (is_fraud), 0)::DECIMAL(22, 2) AS fraud_amount
FROM labelled_payments JOIN card_profiles USING (card_id)
WHERE home_country IS NOT NULL AND country IS NOT NULL
GROUP BY home_country, country
HAVING count(*) >= 30
