-- uses: landed_files
SELECT dataset, delivery_id, delivered_at,
    unnest(objects) AS item, generate_subscripts(objects, 1) AS place
FROM (
    SELECT *, CASE WHEN json_valid(file_text) THEN json_extract(file_text, '$[*]') END AS objects
    FROM landed_files
    WHERE dataset IN ('customer-profiles', 'fraud-reports'))
WHERE list_bool_and([json_type(element) = 'OBJECT' FOR element IN objects])
