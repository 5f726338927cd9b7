-- uses: labelled_payments, device_context
SELECT channel, any_vpn IS TRUE AS uses_vpn, all_known IS FALSE AS uses_unknown_device,
    count(*) AS txn_count, count(*) FILTER (is_fraud) AS fraud_count,
    fraud_count / txn_count AS fraud_rate,
    coalesce(sum(amount) FILTER (is_fraud), 0)::DECIMAL(22, 2) AS fraud_amount,
    (3.50 * count(*) FILTER (NOT is_fraud))::DECIMAL(22, 2) AS friction_cost,
    fraud_amount > friction_cost AS should_challenge
FROM labelled_payments LEFT JOIN device_context USING (txn_id)
GROUP BY channel, uses_vpn, uses_unknown_device
