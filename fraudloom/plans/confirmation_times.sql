-- uses: unique_reports
SELECT txn_id, min(report_time) AS reported_at
FROM unique_reports
WHERE resolution = 'confirmed_fraud'
GROUP BY txn_id
