-- uses: landed_files
SELECT d.delivery_id, d.dataset, d.file_name,
    CASE WHEN d.file_text IS NULL THEN 'missing'
        WHEN d.delivery_id = l.delivery_id THEN 'landed' ELSE 'skipped' END AS status,
    strlen(d.file_text) AS source_bytes, sha256(l.file_text) AS landed_sha256
FROM landing_files d
LEFT JOIN landed_files l USING (dataset, file_name)
