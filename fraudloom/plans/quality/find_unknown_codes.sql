WITH codes AS (
    SELECT txn_id AS id, column_name, code
    FROM card_transactions UNPIVOT (code FOR column_name IN (currency, channel, country))
    UNION ALL
    SELECT session_id, column_name, code
    FROM device_fingerprints UNPIVOT (code FOR column_name IN (device_type, os, browser,
        ip_country)))
SELECT column_name, lower(trim(code, ' ')) AS code_value, count(DISTINCT id) AS record_count,
    min(id) AS example_id
FROM codes
WHERE NOT list_contains(CASE column_name
    WHEN 'currency' THEN ['usd', 'cad', 'gbp', 'eur']
    WHEN 'channel' THEN ['online', 'in_store', 'atm', 'contactless']
    WHEN 'device_type' THEN ['mobile', 'desktop', 'tablet']
    WHEN 'os' THEN ['ios', 'android', 'windows', 'macos', 'linux']
    WHEN 'browser' THEN ['chrome', 'safari', 'firefox', 'edge', 'samsung_internet', 'opera']
    ELSE ['us', 'ca', 'uk', 'de', 'fr', 'br', 'mx', 'in', 'cn', 'ng', 'ru', 'jp', 'au'] END,
        code_value)
GROUP BY ALL
