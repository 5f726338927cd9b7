-- uses: unique_reports
SELECT reported_by, count(*) FILTER (resolution = 'confirmed_fraud') AS confirmed_count,
    count(*) FILTER (resolution = 'false_alarm') AS false_alarm_count,
    count(*) - confirmed_count - false_alarm_count AS other_count,
    confirmed_count / nullif(confirmed_count + false_alarm_count, 0) AS confirmation_rate
FROM unique_reports
GROUP BY reported_by
