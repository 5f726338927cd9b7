-- uses: placed_payments
WITH counted AS (
    SELECT amount, is_fraud, unnest([60, 600, 3600]) AS window_seconds, unnest(counts) AS recent
    FROM (
        SELECT amount, is_fraud, [
            count(*) OVER (card RANGE INTERVAL 60 SECONDS PRECEDING),
            count(*) OVER (card RANGE INTERVAL 600 SECONDS PRECEDING),
            count(*) OVER (card RANGE INTERVAL 3600 SECONDS PRECEDING)] AS counts
        FROM placed_payments
        WINDOW card AS (PARTITION BY card_id ORDER BY txn_time))),
rules AS (
    SELECT window_seconds, unnest(range(1, 9))::INTEGER AS max_allowed
    FROM (SELECT unnest([60, 600, 3600]) AS window_seconds))
SELECT window_seconds, max_allowed,
    count(*) FILTER (recent > max_allowed AND is_fraud) AS true_positives,
    count(*) FILTER (recent > max_allowed AND NOT is_fraud) AS false_positives,
    coalesce(sum(amount) FILTER (recent > max_allowed AND is_fraud), 0)::DECIMAL(22, 2)
        AS caught_amount,
    true_positives / nullif(true_positives + false_positives, 0) AS flag_precision,
    true_positives / nullif(count(*) FILTER (is_fraud), 0) AS flag_recall
FROM rules LEFT JOIN counted USING (window_seconds)
GROUP BY window_seconds, max_allowed
