-- The first delivery of each target that came with a file.
SELECT * FROM landing_files
WHERE file_text IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY dataset, file_name ORDER BY delivery_id) = 1
