-- uses: labelled_payments
SELECT *, fraud_amount / nullif(total_amount, 0) AS amount_rate,
    dense_rank() OVER (ORDER BY fraud_rate DESC)::INTEGER AS risk_rank
FROM (
    SELECT merchant_category, is_high_risk, count(*) AS txn_count,
        count(*) FILTER (is_fraud) AS fraud_count, fraud_count / txn_count AS fraud_rate,
        coalesce(sum(amount), 0)::DECIMAL(22, 2) AS total_amount,
        coalesce(sum(amount) FILTER (is_fraud), 0)::DECIMAL(22, 2) AS fraud_amount
    FROM labelled_payments
    GROUP BY merchant_category, is_high_risk)
