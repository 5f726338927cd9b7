-- uses: labelled_payments, unique_reports
WITH disputes AS (
    SELECT txn_id, sum(amount_disputed) AS disputed FROM unique_reports
    WHERE resolution = 'confirmed_fraud'
    GROUP BY txn_id),
overall AS (SELECT greatest(count(*), 1) AS n,
    count(*) FILTER (is_fraud) AS k FROM labelled_payments),
rated AS (
    SELECT merchant_id, count(txn_id) AS txn_count,
        coalesce(sum(amount), 0)::DECIMAL(22, 2) AS total_amount,
        count(*) FILTER (is_fraud) AS fraud_count,
        coalesce(sum(disputed), 0)::DECIMAL(22, 2) AS disputed_amount,
        (fraud_count * (SELECT n FROM overall) + 50 * (SELECT k FROM overall))
            / ((txn_count + 50) * (SELECT n FROM overall)) AS smoothed_rate,
        risk_score AS old_score
    FROM merchant_directory
    LEFT JOIN labelled_payments USING (merchant_id)
    LEFT JOIN disputes USING (txn_id)
    GROUP BY merchant_id, risk_score)
SELECT *, new_score - old_score AS score_change,
    coalesce(new_score >= 9 AND score_change >= 3, false) AS needs_scrutiny
FROM (
    SELECT *, (1 + 10 * (rank() OVER (ORDER BY smoothed_rate) - 1) // count(*) OVER ())::INTEGER
        AS new_score
    FROM rated)
