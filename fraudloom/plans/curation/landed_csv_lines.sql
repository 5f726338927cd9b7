-- uses: landed_files
SELECT *,
    [nullif(CASE WHEN starts_with(field, '"') THEN replace(field[2:-2], '""', '"') ELSE field END,
        '')
        FOR field IN regexp_extract_all(',' || raw_line, ',("(?:[^"]|"")*"?|[^,]*)', 1)] AS fields
FROM (
    SELECT dataset, file_name, delivered_at, delivery_id,
        generate_subscripts(string_split(file_text, chr(10))[2:], 1) AS place,
        regexp_replace(unnest(string_split(file_text, chr(10))[2:]), '\r$', '') AS raw_line
    FROM landed_files
    WHERE dataset IN ('transactions', 'device-fingerprints', 'merchant-directory'))
WHERE raw_line <> ''
