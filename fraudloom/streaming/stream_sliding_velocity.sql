-- uses: placed_payments
SELECT card_id, window_start, window_start + INTERVAL 10 MINUTES AS window_end,
    count(*) AS txn_count,
    coalesce(sum(amount), 0)::DECIMAL(22, 2) AS amount_sum
FROM (
    SELECT card_id, amount,
        time_bucket(INTERVAL 2 MINUTES, txn_time) - to_minutes(unnest([0, 2, 4, 6, 8]))
            AS window_start
    FROM placed_payments)
GROUP BY card_id, window_start
HAVING count(*) > 5
