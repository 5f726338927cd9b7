-- uses: placed_payments
SELECT txn_id, card_id, prior_count, prior_avg,
    CASE WHEN prior_count > 1 THEN amount / nullif(prior_avg, 0) END AS amount_ratio,
    CASE WHEN varies THEN (amount - prior_avg) / spread END AS amount_zscore
FROM (
    SELECT *, count(amount) OVER earlier AS prior_count, avg(amount) OVER earlier AS prior_avg,
        stddev_samp(amount) OVER earlier AS spread,
        min(amount) OVER earlier < max(amount) OVER earlier AS varies
    FROM placed_payments
    WINDOW earlier AS (PARTITION BY card_id ORDER BY txn_time, txn_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
