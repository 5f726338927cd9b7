-- uses: labelled_payments, card_profiles, country_corridor_risk
SELECT * FROM (
    SELECT * EXCLUDE (is_cross_border),
        (fraud_rate + 1.96 ^ 2 / (2 * txn_count) - 1.96 * sqrt(
            fraud_rate * (1 - fraud_rate) / txn_count + (1.96 / (2 * txn_count)) ^ 2))
            / (1 + 1.96 ^ 2 / txn_count) AS least_likely_rate,
        (SELECT avg(is_fraud::INT) FROM labelled_payments JOIN card_profiles USING (card_id)
            WHERE home_country IS NOT NULL AND country IS NOT NULL) AS overall_rate
    FROM country_corridor_risk
    WHERE is_cross_border AND fraud_count > 0)
WHERE least_likely_rate > overall_rate
