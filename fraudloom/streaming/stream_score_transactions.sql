-- uses: first_arrivals, card_profiles
SELECT txn_id, card_id, txn_time,
    list_where(['over_spend', 'velocity', 'domestic_only'], [over_spend, velocity, domestic_only])
        AS triggered_rules,
    if(over_spend, 30, 0) + if(velocity, 40, 0) + if(domestic_only, 30, 0) AS risk_score,
    CASE WHEN risk_score >= 70 THEN 'block' WHEN risk_score >= 30 THEN 'review' ELSE 'approve' END
        AS recommended_action
FROM (
    SELECT txn_id, card_id, txn_time, coalesce(amount > 3 * avg_monthly_spend, false) AS over_spend,
        card_id IS NOT NULL AND txn_time IS NOT NULL AND row_number() OVER (
            PARTITION BY card_id, floor(epoch(txn_time) / 600) ORDER BY arrival) > 5 AS velocity,
        coalesce(is_international AND (
            SELECT bool_and(e.is_international IS NOT TRUE) FROM card_transactions e
            WHERE e.card_id = t.card_id AND e.txn_time::DATE < t.txn_time::DATE), false)
            AS domestic_only
    FROM first_arrivals t LEFT JOIN card_profiles USING (card_id))
