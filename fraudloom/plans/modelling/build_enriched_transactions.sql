-- uses: labelled_payments, card_profiles, device_context, unique_reports
SELECT t.* EXCLUDE (is_high_risk, is_fraud, is_flagged), txn_time::DATE AS txn_date,
    customer_id, home_country, avg_monthly_spend, risk_score AS merchant_risk_score,
    coalesce(session_count, 0) AS session_count, any_vpn, all_known, max_login_attempts,
    CASE WHEN is_fraud THEN 'confirmed'
        WHEN txn_id IN (SELECT txn_id FROM unique_reports WHERE resolution = 'false_alarm')
        THEN 'false_alarm' ELSE 'unreported' END AS label,
    is_fraud
FROM labelled_payments t
LEFT JOIN card_profiles USING (card_id)
LEFT JOIN merchant_directory USING (merchant_id)
LEFT JOIN device_context USING (txn_id)
