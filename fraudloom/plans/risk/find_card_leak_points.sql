-- uses: placed_payments
WITH months AS (
    SELECT merchant_id, date_trunc('month', txn_time)::DATE AS month_start,
        count(DISTINCT card_id) AS card_count,
        count(DISTINCT card_id) FILTER (onset <= txn_time + INTERVAL 720 HOURS) AS victim_count
    FROM (
        SELECT *, min(txn_time) FILTER (is_fraud) OVER (PARTITION BY card_id) AS onset
        FROM placed_payments)
    WHERE merchant_id IS NOT NULL AND (onset IS NULL OR txn_time < onset)
    GROUP BY ALL)
SELECT *, card_count * (sum(victim_count) OVER all_merchants / sum(card_count) OVER all_merchants)
        AS expected_victims,
    victim_count / expected_victims AS lift
FROM months
WINDOW all_merchants AS (PARTITION BY month_start)
QUALIFY victim_count > 0
