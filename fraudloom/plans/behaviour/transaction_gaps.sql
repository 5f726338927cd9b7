-- uses: placed_payments
SELECT txn_id, card_id, lag(txn_id) OVER card AS previous_txn_id,
    (epoch_us(txn_time) - epoch_us(lag(txn_time) OVER card)) / 1e6 AS gap_seconds,
    (amount - lag(amount) OVER card)::DECIMAL(22, 2) AS amount_step
FROM placed_payments
WINDOW card AS (PARTITION BY card_id ORDER BY txn_time, txn_id)
