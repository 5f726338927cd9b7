-- uses: labelled_payments, unique_reports
SELECT date_trunc('month', txn_time)::DATE AS month_start, count(*) AS fraud_count,
    count(*) FILTER (caught) AS caught_count, caught_count / fraud_count AS detection_rate,
    coalesce(sum(amount) FILTER (NOT caught), 0)::DECIMAL(22, 2) AS missed_amount,
    count(*) FILTER (delay < 0) AS negative_delay_count,
    avg(delay / 3.6e9) FILTER (delay >= 0) AS avg_delay_hours
FROM (
    SELECT txn_time, amount,
        EXISTS (FROM review_flags f
            WHERE f.txn_id = t.txn_id AND flagged_at <= t.txn_time + INTERVAL 60 SECONDS) AS caught,
        (SELECT epoch_us(min(report_time)) FROM unique_reports r
            WHERE r.txn_id = t.txn_id AND resolution = 'confirmed_fraud') - epoch_us(txn_time)
                AS delay
    FROM labelled_payments t
    WHERE is_fraud AND txn_time IS NOT NULL)
GROUP BY month_start
