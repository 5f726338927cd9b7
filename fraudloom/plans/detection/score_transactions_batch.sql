-- uses: rule_hits
SELECT txn_id, card_id, txn_time,
    list_where(['over_spend', 'velocity', 'domestic_only'], [over_spend, velocity, domestic_only])
        AS triggered_rules,
    if(over_spend, 30, 0) + if(velocity, 40, 0) + if(domestic_only, 30, 0) AS risk_score,
    CASE WHEN risk_score >= 70 THEN 'block' WHEN risk_score >= 30 THEN 'review' ELSE 'approve' END
        AS recommended_action
FROM rule_hits
