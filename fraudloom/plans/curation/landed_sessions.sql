-- uses: landed_csv_lines
SELECT fields[1] AS session_id, fields[2] AS txn_id, fields[3] AS device_type, fields[4] AS os,
    fields[5] AS browser, fields[6] AS ip_country, fields[7] AS ip_city,
    CASE lower(fields[8]) WHEN 'true' THEN true WHEN 'false' THEN false END AS is_vpn,
    CASE lower(fields[9]) WHEN 'true' THEN true WHEN 'false' THEN false END AS is_known_device,
    try_cast(fields[10] AS INTEGER) AS login_attempt_count,
    delivery_id, place
FROM landed_csv_lines
WHERE dataset = 'device-fingerprints' AND len(fields) = 10
