-- uses: labelled_payments
SELECT merchant_id, (row_number() OVER ranked)::INTEGER AS loss_rank, merchant_name, fraud_count,
    fraud_amount,
    sum(fraud_amount) OVER ranked / nullif(sum(fraud_amount) OVER (), 0) AS cumulative_share
FROM (
    SELECT merchant_id, count(*) AS fraud_count,
        coalesce(sum(amount), 0)::DECIMAL(22, 2) AS fraud_amount
    FROM labelled_payments
    WHERE is_fraud AND merchant_id IS NOT NULL
    GROUP BY merchant_id)
LEFT JOIN merchant_directory USING (merchant_id)
WINDOW ranked AS (ORDER BY fraud_amount DESC, merchant_id)
QUALIFY loss_rank <= 100
