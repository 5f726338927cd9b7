-- uses: landed_sessions
SELECT * EXCLUDE (delivery_id, place) FROM landed_sessions
