-- Each transaction of the topic from its first usable record, numbered in order of arrival.
SELECT item ->> 'txn_id' AS txn_id,
    CASE WHEN regexp_full_match(item ->> 'timestamp', '\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d')
        THEN try_strptime(replace(item ->> 'timestamp', 'T', ' '), '%Y-%m-%d %H:%M:%S')
        END AS txn_time,
    item ->> 'card_id' AS card_id, item ->> 'merchant_id' AS merchant_id,
    try_cast(item ->> 'amount' AS DECIMAL(12, 2)) AS amount,
    upper(trim(item ->> 'currency', ' ')) AS currency,
    lower(trim(item ->> 'merchant_category', ' ')) AS merchant_category,
    upper(trim(item ->> 'country', ' ')) AS country,
        lower(trim(item ->> 'channel', ' ')) AS channel,
    CASE lower(item ->> 'is_international') WHEN 'true' THEN true WHEN 'false' THEN false END
        AS is_international,
    arrived_at, arrival
FROM (
    SELECT arrived_at, CASE WHEN json_valid(record_value) THEN record_value::JSON END AS item,
        row_number() OVER (ORDER BY arrived_at, topic_partition, record_offset) AS arrival
    FROM transaction_topic)
WHERE json_type(item, '$.txn_id') = 'VARCHAR'
QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY arrival) = 1
