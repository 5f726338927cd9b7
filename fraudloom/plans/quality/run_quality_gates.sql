-- uses: gate_daily_fraud_rate
SELECT *, failed_count * 100 <= checked_count AS passed
FROM (
    SELECT 'amount_range' AS gate, count(*) AS checked_count,
        count(*) - count(*) FILTER (amount > 0 AND amount <= 100000) AS failed_count
    FROM card_transactions
    UNION ALL
    SELECT 'resolution_valid', count(*), count(*)
        - count(*) FILTER (lower(trim(resolution, ' ')) IN ('confirmed_fraud', 'false_alarm'))
    FROM fraud_reports
    UNION ALL
    SELECT 'unique_txn_id', count(*), count(*) FILTER (copies > 1)
    FROM (SELECT count(*) AS copies FROM card_transactions GROUP BY txn_id)
    UNION ALL
    SELECT 'daily_fraud_rate', count(*), count(*) FILTER (status <> 'ok')
        FROM gate_daily_fraud_rate)
