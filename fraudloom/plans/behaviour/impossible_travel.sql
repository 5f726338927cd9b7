-- uses: placed_payments
SELECT txn_id, card_id, txn_time, country, lag(txn_id) OVER card AS previous_txn_id,
    lag(country) OVER card AS previous_country,
    (epoch_us(txn_time) - epoch_us(lag(txn_time) OVER card)) / 1e6 AS gap_seconds, is_fraud
FROM placed_payments
WHERE channel IN ('in_store', 'atm', 'contactless') AND country <> ''
WINDOW card AS (PARTITION BY card_id ORDER BY txn_time, txn_id)
QUALIFY country <> previous_country AND gap_seconds <= 7200
