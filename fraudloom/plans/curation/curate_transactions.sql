-- uses: landed_transactions
SELECT * EXCLUDE (file_name, raw_line, delivered_at, failed_rules), txn_time::DATE AS txn_date
FROM landed_transactions
WHERE len(failed_rules) = 0
QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY txn_time DESC, card_id, merchant_id,
    amount, currency, merchant_category, country, channel, is_international) = 1
