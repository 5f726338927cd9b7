-- uses: placed_payments, transaction_gaps
SELECT first(txn_id ORDER BY txn_time, txn_id) AS first_txn_id, card_id,
    min(txn_time) AS start_time, max(txn_time) AS end_time, count(*) AS txn_count,
    coalesce(sum(amount), 0)::DECIMAL(22, 2) AS total_amount,
    min(amount) AS min_amount, max(amount) AS max_amount,
    count(DISTINCT merchant_id) AS merchant_count, count(*) FILTER (is_fraud) AS fraud_count
FROM (
    SELECT *, count(*) FILTER (gap_seconds > 600)
        OVER (PARTITION BY card_id ORDER BY txn_time, txn_id) AS burst
    FROM placed_payments JOIN transaction_gaps USING (txn_id, card_id))
GROUP BY card_id, burst
HAVING count(*) > 1
