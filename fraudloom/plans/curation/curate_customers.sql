-- uses: landed_profiles
SELECT * EXCLUDE (delivery_id, delivered_at, place) FROM landed_profiles
