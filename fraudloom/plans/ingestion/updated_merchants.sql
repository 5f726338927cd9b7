-- uses: landed_merchants
SELECT * EXCLUDE (delivery_id, place) FROM landed_merchants WHERE merchant_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY merchant_id ORDER BY delivery_id DESC, place DESC) = 1
UNION ALL
FROM merchant_directory ANTI JOIN landed_merchants USING (merchant_id)
