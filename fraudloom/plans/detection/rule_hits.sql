-- uses: labelled_payments, card_profiles, rolling_velocity
SELECT t.*, coalesce(amount > 3 * avg_monthly_spend, false) AS over_spend,
    coalesce(txn_count_10m > 5, false) AS velocity,
    coalesce(is_international AND (
        SELECT bool_and(e.is_international IS NOT TRUE) FROM card_transactions e
        WHERE e.card_id = t.card_id AND e.txn_time < t.txn_time), false) AS domestic_only
FROM labelled_payments t
LEFT JOIN card_profiles USING (card_id)
LEFT JOIN rolling_velocity USING (txn_id)
