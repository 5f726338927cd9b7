SELECT commit_id, consumer_group, topic_partition, committed_at, end_offset,
    greatest(end_offset - committed_offset, 0) AS lag_records,
    coalesce(lag_records > 0 AND committed_offset <= previous_offset, false) AS is_stalled
FROM (
    SELECT *,
        (SELECT max(record_offset) + 1 FROM transaction_topic r
            WHERE r.topic_partition = c.topic_partition AND arrived_at <= committed_at)
                AS end_offset,
        lag(committed_offset) OVER (PARTITION BY consumer_group, topic_partition
            ORDER BY committed_at, commit_id) AS previous_offset
    FROM consumer_commits c)
