-- uses: placed_payments
SELECT txn_id, card_id, txn_time,
    count(*) OVER short AS txn_count_10m,
    coalesce(sum(amount) OVER short, 0)::DECIMAL(22, 2) AS amount_sum_10m,
    count(DISTINCT merchant_id) OVER short AS merchant_count_10m,
    count(*) OVER long AS txn_count_24h,
    coalesce(sum(amount) OVER long, 0)::DECIMAL(22, 2) AS amount_sum_24h,
    count(DISTINCT merchant_id) OVER long AS merchant_count_24h
FROM placed_payments
WINDOW short AS (PARTITION BY card_id ORDER BY txn_time RANGE INTERVAL 600 SECONDS PRECEDING),
    long AS (PARTITION BY card_id ORDER BY txn_time RANGE INTERVAL 86400 SECONDS PRECEDING)
