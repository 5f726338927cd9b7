-- uses: placed_payments
SELECT *, (sum(month_spend) OVER recent)::DECIMAL(22, 2) AS trailing_spend,
    (count(*) OVER recent)::INTEGER AS active_months,
    sum(month_spend) OVER recent / 6 AS avg_monthly_spend
FROM (
    SELECT card_id, date_trunc('month', txn_time)::DATE AS month_start,
        coalesce(sum(amount), 0)::DECIMAL(22, 2) AS month_spend
    FROM placed_payments
    GROUP BY ALL)
WINDOW recent AS (PARTITION BY card_id ORDER BY month_start RANGE INTERVAL 5 MONTHS PRECEDING)
