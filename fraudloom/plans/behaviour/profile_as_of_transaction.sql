SELECT txn_id, t.card_id, txn_time, snapshot_id, effective_at, avg_monthly_spend, credit_limit,
    coalesce(amount > 3 * avg_monthly_spend, false) AS is_over_spend
FROM card_transactions t
LEFT JOIN profile_history h ON h.card_id = t.card_id AND effective_at <= txn_time
QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY effective_at DESC, snapshot_id DESC) = 1
