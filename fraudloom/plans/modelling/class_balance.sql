-- uses: labelled_payments
SELECT *, txn_count / sum(txn_count) OVER () AS class_share,
    sum(txn_count) OVER () / (2 * txn_count) AS class_weight
FROM (
    SELECT is_fraud, count(*) AS txn_count, count(*) - count(r.txn_id) AS unreported_count
    FROM labelled_payments LEFT JOIN (SELECT DISTINCT txn_id FROM fraud_reports) r USING (txn_id)
    GROUP BY is_fraud)
