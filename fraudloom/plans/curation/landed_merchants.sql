-- uses: landed_csv_lines
SELECT fields[1] AS merchant_id, fields[2] AS merchant_name, fields[3] AS category,
    fields[4] AS country, try_cast(fields[5] AS INTEGER) AS risk_score,
    try_cast(fields[6] AS DECIMAL(12, 2)) AS avg_transaction_amount,
    try_cast(fields[7] AS INTEGER) AS monthly_volume,
    delivery_id, place
FROM landed_csv_lines
WHERE dataset = 'merchant-directory' AND len(fields) = 7
