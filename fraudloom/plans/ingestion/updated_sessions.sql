-- uses: landed_sessions
FROM device_fingerprints
UNION ALL BY NAME
FROM landed_sessions ANTI JOIN device_fingerprints USING (session_id) WHERE session_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY delivery_id, place) = 1
