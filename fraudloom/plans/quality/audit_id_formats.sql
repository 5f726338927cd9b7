WITH formats(id_column, pattern) AS (VALUES
    ('card_transactions.txn_id', 'TXN-\d{7,18}'),
    ('card_transactions.card_id', 'CARD-\d{6,18}'),
    ('card_transactions.merchant_id', 'MERCH-\d{5,18}'),
    ('fraud_reports.report_id', 'FR-\d{6,18}'),
    ('fraud_reports.txn_id', 'TXN-\d{7,18}'),
    ('device_fingerprints.session_id', 'DSESS-\d{7,18}'),
    ('device_fingerprints.txn_id', 'TXN-\d{7,18}')),
ids(source, id) AS (
    SELECT 'card_transactions.txn_id', txn_id FROM card_transactions
    UNION ALL SELECT 'card_transactions.card_id', card_id FROM card_transactions
    UNION ALL SELECT 'card_transactions.merchant_id', merchant_id FROM card_transactions
    UNION ALL SELECT 'fraud_reports.report_id', report_id FROM fraud_reports
    UNION ALL SELECT 'fraud_reports.txn_id', txn_id FROM fraud_reports
    UNION ALL SELECT 'device_fingerprints.session_id', session_id FROM device_fingerprints
    UNION ALL SELECT 'device_fingerprints.txn_id', txn_id FROM device_fingerprints)
SELECT id_column, count(source) - count(id) AS null_count, count(number) AS well_formed_count,
    count(id) - count(number) AS malformed_count, min(number) AS min_number,
        max(number) AS max_number
FROM (
    SELECT *, CASE WHEN regexp_full_match(id, pattern) THEN split_part(id, '-', 2)::BIGINT END
        AS number
    FROM formats LEFT JOIN ids ON source = id_column)
GROUP BY id_column
