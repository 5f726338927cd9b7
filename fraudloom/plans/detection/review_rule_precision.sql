-- uses: labelled_payments
SELECT rule_id, count(*) FILTER (is_fraud) AS true_positives,
    count(*) FILTER (NOT is_fraud) AS false_positives, true_positives / count(*) AS flag_precision,
    count(*) FILTER (is_sole AND is_fraud) AS sole_true_positives,
    count(*) FILTER (is_sole AND NOT is_fraud) AS sole_false_positives
FROM (
    SELECT rule_id, is_fraud, count(*) OVER (PARTITION BY txn_id) = 1 AS is_sole
    FROM (SELECT DISTINCT rule_id, txn_id FROM review_flags WHERE rule_id IS NOT NULL)
    JOIN labelled_payments USING (txn_id))
GROUP BY rule_id
