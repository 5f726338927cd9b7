-- uses: labelled_payments, confirmation_times
SELECT days_waited, count(*) AS observed_count,
    count(*) FILTER (delay <= days_waited * 86400000000) AS known_count,
    known_count / count(*) AS known_share,
    coalesce(sum(amount) FILTER (delay > days_waited * 86400000000), 0)::DECIMAL(22, 2)
        AS hidden_amount
FROM (
    SELECT amount, epoch_us(reported_at) - epoch_us(txn_time) AS delay,
        epoch_us((SELECT max(reported_at) FROM confirmation_times)) - epoch_us(txn_time) AS age,
        unnest([1, 3, 7, 14, 30, 60, 90]) AS days_waited
    FROM labelled_payments JOIN confirmation_times USING (txn_id))
WHERE delay >= 0 AND age >= days_waited * 86400000000
GROUP BY days_waited
