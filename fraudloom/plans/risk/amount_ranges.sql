-- uses: labelled_payments
SELECT merchant_category, count(*) AS txn_count, min(amount) AS min_amount,
    quantile_cont(amount::DOUBLE, 0.01) AS p01, quantile_cont(amount::DOUBLE, 0.5) AS p50,
    quantile_cont(amount::DOUBLE, 0.99) AS p99, max(amount) AS max_amount
FROM labelled_payments
WHERE amount > 0
GROUP BY merchant_category
