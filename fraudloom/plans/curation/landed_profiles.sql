-- uses: landed_json_objects
SELECT item ->> 'customer_id' AS customer_id, item ->> 'card_id' AS card_id,
    try_cast(item ->> 'age' AS INTEGER) AS age,
    item ->> 'income_bracket' AS income_bracket,
    try_cast(item ->> 'account_age_months' AS INTEGER) AS account_age_months,
    try_cast(item ->> 'avg_monthly_spend' AS DECIMAL(12, 2)) AS avg_monthly_spend,
    item ->> 'home_country' AS home_country,
    try_cast(item -> 'typical_categories' AS VARCHAR[]) AS typical_categories,
    try_cast(item ->> 'credit_limit' AS INTEGER) AS credit_limit,
    delivery_id, delivered_at, place
FROM landed_json_objects
WHERE dataset = 'customer-profiles'
