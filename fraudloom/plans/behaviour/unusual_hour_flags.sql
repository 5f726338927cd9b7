-- uses: placed_payments
SELECT txn_id, card_id, day_quarter, prior_count, alike / nullif(prior_count, 0) AS prior_share,
    prior_count >= 5 AND alike * 10 < prior_count AS is_unusual_hour
FROM (
    SELECT *, row_number() OVER (PARTITION BY card_id ORDER BY txn_time, txn_id) - 1 AS prior_count,
        row_number() OVER (PARTITION BY card_id, day_quarter ORDER BY txn_time, txn_id) - 1 AS alike
    FROM (SELECT *, (hour(txn_time) // 6)::INTEGER AS day_quarter FROM placed_payments))
