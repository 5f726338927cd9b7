-- uses: placed_payments
SELECT card_id, time_bucket(INTERVAL 10 MINUTES, txn_time) AS window_start,
    window_start + INTERVAL 10 MINUTES AS window_end, count(*) AS txn_count,
    coalesce(sum(amount), 0)::DECIMAL(22, 2) AS amount_sum, count(*) > 5 AS is_alert
FROM placed_payments
GROUP BY card_id, window_start
