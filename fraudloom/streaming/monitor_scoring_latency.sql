SELECT date_trunc('hour', arrived_at) AS hour_start, count(*) AS record_count,
    count(*) FILTER (seconds IS NULL) AS pending_count, count(*) FILTER (seconds > 60) AS late_count,
    count(*) FILTER (seconds <= 60) / count(*) AS on_time_share,
    quantile_cont(seconds, 0.5) AS p50_seconds, quantile_cont(seconds, 0.99) AS p99_seconds,
    max(seconds) AS max_seconds
FROM (
    SELECT arrived_at, (epoch_us(min(committed_at)) - epoch_us(arrived_at)) / 1e6 AS seconds
    FROM transaction_topic r LEFT JOIN consumer_commits c
        ON consumer_group = 'live-scoring' AND c.topic_partition = r.topic_partition
        AND committed_at >= arrived_at AND committed_offset > record_offset
    GROUP BY r.topic_partition, record_offset, arrived_at)
GROUP BY hour_start
