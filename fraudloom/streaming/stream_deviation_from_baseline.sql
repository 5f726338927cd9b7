-- uses: first_arrivals, labelled_payments
SELECT t.txn_id, t.card_id, count(b.txn_id) AS baseline_count,
    CASE WHEN min(b.amount) < max(b.amount)
        THEN (t.amount - avg(b.amount)) / stddev_samp(b.amount) END AS amount_zscore,
    CASE WHEN t.merchant_category IS NOT NULL AND baseline_count > 0
        THEN count(*) FILTER (b.merchant_category = t.merchant_category) = 0 END AS is_new_category
FROM first_arrivals t
LEFT JOIN (
    FROM labelled_payments
    WHERE txn_time::DATE < (SELECT min(arrived_at)::DATE FROM transaction_topic)) b USING (card_id)
GROUP BY t.txn_id, t.card_id, t.amount, t.merchant_category
