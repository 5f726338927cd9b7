-- uses: unique_reports
SELECT *, disputed_amount / nullif(sum(disputed_amount) OVER (), 0) AS loss_share
FROM (
    SELECT fraud_type, count(*) AS report_count, count(DISTINCT txn_id) AS txn_count,
        coalesce(sum(amount_disputed), 0)::DECIMAL(22, 2) AS disputed_amount
    FROM unique_reports
    WHERE resolution = 'confirmed_fraud'
    GROUP BY fraud_type)
