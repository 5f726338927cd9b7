-- uses: landed_merchants
SELECT * EXCLUDE (delivery_id, place) FROM landed_merchants
