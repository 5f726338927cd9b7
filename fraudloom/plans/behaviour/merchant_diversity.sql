-- uses: placed_payments
SELECT card_id, date_trunc('month', txn_time)::DATE AS month_start, count(*) AS txn_count,
    count(DISTINCT merchant_id) AS merchant_count,
    count(DISTINCT merchant_category) AS category_count, count(DISTINCT country) AS country_count
FROM placed_payments
GROUP BY ALL
