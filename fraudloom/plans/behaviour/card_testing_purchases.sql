-- uses: placed_payments
SELECT txn_id, card_id, txn_time, amount,
    count(*) FILTER (amount > 0 AND amount <= 5) OVER last_hour AS probe_count, is_fraud
FROM placed_payments
WINDOW last_hour AS (PARTITION BY card_id ORDER BY txn_time RANGE INTERVAL 1 HOUR PRECEDING)
QUALIFY amount > 5 AND probe_count >= 3
