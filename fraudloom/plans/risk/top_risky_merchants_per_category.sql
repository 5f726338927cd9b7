-- uses: labelled_payments
SELECT merchant_id, category,
    row_number() OVER (PARTITION BY category ORDER BY fraud_rate DESC, merchant_id)::INTEGER
        AS risk_rank,
    txn_count, fraud_count, fraud_rate
FROM (
    SELECT merchant_id, lower(trim(m.category, ' ')) AS category, count(*) AS txn_count,
        count(*) FILTER (is_fraud) AS fraud_count, fraud_count / txn_count AS fraud_rate
    FROM labelled_payments JOIN merchant_directory m USING (merchant_id)
    GROUP BY merchant_id, m.category)
WHERE txn_count >= 20 AND fraud_count > 0
QUALIFY risk_rank <= 5
