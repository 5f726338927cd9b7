-- Each device session once, with standardized codes.
SELECT DISTINCT * REPLACE (
    lower(trim(device_type, ' ')) AS device_type,
    lower(trim(os, ' ')) AS os,
    lower(trim(browser, ' ')) AS browser,
    upper(trim(ip_country, ' ')) AS ip_country)
FROM device_fingerprints
