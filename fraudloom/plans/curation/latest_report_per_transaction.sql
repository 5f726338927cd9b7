-- uses: unique_reports
SELECT txn_id, report_id, report_time, resolution, amount_disputed,
    count(*) OVER txn AS report_count,
    list_has_all(list(resolution) OVER txn, ['confirmed_fraud', 'false_alarm']) AS is_conflicting
FROM unique_reports
WHERE txn_id IS NOT NULL
WINDOW txn AS (PARTITION BY txn_id)
QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY report_time DESC NULLS LAST, report_id) = 1
