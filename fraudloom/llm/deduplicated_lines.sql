WITH lines AS (
    SELECT doc_id, line, place,
        translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM (
        SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS place
        FROM (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents))),
holders AS (
    SELECT key, count(DISTINCT doc_id) AS n_documents, max(doc_id) AS keeper FROM lines GROUP BY key)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), ''))
        AS kept_sha256
FROM (
    SELECT *, length(key) >= 20 AND n_documents >= 3 AND doc_id < keeper AS dropped
    FROM lines JOIN holders USING (key))
GROUP BY doc_id
