-- uses: landed_json_objects
SELECT item ->> 'report_id' AS report_id, item ->> 'txn_id' AS txn_id,
    item ->> 'timestamp' AS report_time, item ->> 'reported_by' AS reported_by,
    nullif(item ->> 'fraud_type', '') AS fraud_type,
    try_cast(item ->> 'amount_disputed' AS DECIMAL(12, 2)) AS amount_disputed,
    item ->> 'resolution' AS resolution,
    try_cast(item ->> 'chargeback_fee' AS DECIMAL(12, 2)) AS chargeback_fee,
    delivered_at, delivery_id, place
FROM landed_json_objects
WHERE dataset = 'fraud-reports'
