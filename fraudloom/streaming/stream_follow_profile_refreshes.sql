-- uses: first_arrivals, stream_score_transactions
SELECT txn_id, card_id, profile_date, snapshot_id, avg_monthly_spend,
    list_where(['over_spend', 'velocity', 'domestic_only'], [over_spend, velocity, domestic_only])
        AS triggered_rules,
    if(over_spend, 30, 0) + if(velocity, 40, 0) + if(domestic_only, 30, 0) AS risk_score,
    CASE WHEN risk_score >= 70 THEN 'block' WHEN risk_score >= 30 THEN 'review' ELSE 'approve' END
        AS recommended_action
FROM (
    SELECT txn_id, t.card_id, arrived_at::DATE AS profile_date, snapshot_id, avg_monthly_spend,
        coalesce(amount > 3 * avg_monthly_spend, false) AS over_spend,
        list_contains(triggered_rules, 'velocity') AS velocity,
        list_contains(triggered_rules, 'domestic_only') AS domestic_only
    FROM first_arrivals t JOIN stream_score_transactions USING (txn_id)
    LEFT JOIN profile_history h
        ON h.card_id = t.card_id AND effective_at <= date_trunc('day', arrived_at)
    QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY effective_at DESC, snapshot_id DESC) = 1)
