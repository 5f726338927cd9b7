-- uses: placed_payments
SELECT a.txn_id AS first_txn_id, b.txn_id AS second_txn_id, card_id,
    (epoch_us(b.txn_time) - epoch_us(a.txn_time)) / 1e6 AS gap_seconds,
    a.merchant_id <> b.merchant_id AS is_other_merchant
FROM placed_payments a JOIN placed_payments b USING (card_id)
WHERE (a.txn_time, a.txn_id) < (b.txn_time, b.txn_id) AND gap_seconds <= 600
