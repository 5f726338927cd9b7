-- uses: landed_reports, unique_reports
WITH verdicts AS (
    SELECT txn_id, resolution, true AS is_stored FROM unique_reports
    UNION ALL
    SELECT txn_id, lower(trim(resolution, ' ')), false
    FROM landed_reports ANTI JOIN fraud_reports USING (report_id)
    WHERE report_id IS NOT NULL),
labels AS (
    SELECT txn_id,
        CASE WHEN bool_or(is_stored AND resolution = 'confirmed_fraud') THEN 'confirmed'
            WHEN bool_or(is_stored AND resolution = 'false_alarm') THEN 'false_alarm'
            ELSE 'unreported' END AS old_label,
        CASE WHEN bool_or(resolution = 'confirmed_fraud') THEN 'confirmed'
            WHEN bool_or(resolution = 'false_alarm') THEN 'false_alarm'
            ELSE 'unreported' END AS new_label
    FROM verdicts
    GROUP BY txn_id)
SELECT DISTINCT txn_id, txn_time::DATE AS txn_date, old_label, new_label
FROM card_transactions JOIN labels USING (txn_id)
WHERE old_label <> new_label
