-- uses: ingest_new_transactions, landed_reports
WITH landed AS (FROM landed_reports WHERE report_id IS NOT NULL),
reports AS (
    SELECT txn_id, resolution FROM fraud_reports
    UNION ALL
    SELECT txn_id, resolution FROM landed ANTI JOIN fraud_reports USING (report_id)),
charges AS (SELECT txn_id, max(chargeback_fee) AS fee FROM landed GROUP BY txn_id, report_id)
SELECT date_trunc('month', txn_time)::DATE AS month_start,
    coalesce(sum(amount), 0)::DECIMAL(22, 2) AS total_amount,
    count(*) FILTER (is_fraud) AS fraud_count,
    coalesce(sum(amount) FILTER (is_fraud), 0)::DECIMAL(22, 2) AS fraud_loss,
    count(*) FILTER (is_flagged AND NOT is_fraud) AS false_positives,
    (false_positives * 3.50)::DECIMAL(22, 2) AS review_cost,
    coalesce(sum(fees), 0)::DECIMAL(22, 2) AS chargeback_fees,
    (fraud_loss + review_cost + chargeback_fees)::DECIMAL(22, 2) AS total_cost,
    fraud_loss / nullif(total_amount, 0) AS loss_rate
FROM (
    SELECT *,
        EXISTS (FROM reports r
            WHERE r.txn_id = t.txn_id AND lower(trim(resolution, ' ')) = 'confirmed_fraud')
                AS is_fraud,
        EXISTS (FROM review_flags f WHERE f.txn_id = t.txn_id) AS is_flagged,
        (SELECT sum(fee) FROM charges c WHERE c.txn_id = t.txn_id) AS fees
    FROM ingest_new_transactions t)
GROUP BY month_start
