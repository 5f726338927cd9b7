-- Each report once, with standardized codes and its time read as UTC.
SELECT DISTINCT * REPLACE (
    CASE WHEN regexp_full_match(report_time, '\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d')
        THEN try_strptime(replace(report_time, 'T', ' '), '%Y-%m-%d %H:%M:%S') END AS report_time,
    lower(trim(reported_by, ' ')) AS reported_by,
    lower(trim(fraud_type, ' ')) AS fraud_type,
    lower(trim(resolution, ' ')) AS resolution)
FROM fraud_reports
