-- uses: labelled_payments
SELECT card_id, count(*) AS txn_count, avg(amount) AS avg_amount,
    stddev_samp(amount) AS stddev_amount,
    coalesce((list(merchant_category ORDER BY category_uses DESC, merchant_category)
        FILTER (is_first_use AND merchant_category IS NOT NULL))[:5], []) AS top_categories,
    (first(hour(txn_time) ORDER BY hour_uses DESC, hour(txn_time))
        FILTER (txn_time IS NOT NULL))::INTEGER AS usual_hour,
    max(txn_time) AS last_txn_time, count(*) FILTER (is_international) = 0 AS is_domestic_only
FROM (
    SELECT *, count(*) OVER category AS category_uses,
        row_number() OVER category = 1 AS is_first_use,
        count(*) OVER (PARTITION BY card_id, hour(txn_time)) AS hour_uses
    FROM labelled_payments
    WINDOW category AS (PARTITION BY card_id, merchant_category))
WHERE card_id IS NOT NULL
GROUP BY card_id
