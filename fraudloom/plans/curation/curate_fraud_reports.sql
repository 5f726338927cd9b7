-- uses: landed_reports
SELECT * EXCLUDE (chargeback_fee, delivered_at, delivery_id, place) FROM landed_reports
