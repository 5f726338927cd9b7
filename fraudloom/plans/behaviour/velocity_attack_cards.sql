-- uses: placed_payments, rolling_velocity
SELECT v.card_id, count(*) AS breach_count,
    coalesce(sum(amount), 0)::DECIMAL(22, 2) AS breach_amount,
    min(v.txn_time) AS first_breach_time, max(v.txn_time) AS last_breach_time,
    max(txn_count_10m) AS peak_count,
    first(v.txn_time ORDER BY txn_count_10m DESC, v.txn_time) AS peak_time
FROM rolling_velocity v JOIN placed_payments USING (txn_id)
WHERE txn_count_10m > 5
GROUP BY v.card_id
