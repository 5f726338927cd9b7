-- uses: labelled_payments, card_profiles
WITH measured AS (
    SELECT card_id, is_fraud, amount::DOUBLE AS amount, is_international::DOUBLE AS international,
        (channel = 'online')::DOUBLE AS online, (hour(txn_time) < 6)::DOUBLE AS night,
        (NOT list_contains(typical_categories, merchant_category))::DOUBLE AS unusual_category
    FROM labelled_payments LEFT JOIN card_profiles USING (card_id)
    WHERE card_id IS NOT NULL),
cards AS (
    SELECT measure, avg(x) FILTER (is_fraud) AS fraud, avg(x) FILTER (NOT is_fraud) AS normal
    FROM measured UNPIVOT (x FOR measure IN (amount, international, online, night,
        unusual_category))
    GROUP BY measure, card_id
    HAVING fraud IS NOT NULL AND normal IS NOT NULL)
SELECT *, row_number() OVER (ORDER BY abs(standardized_shift) DESC NULLS LAST, measure)::INTEGER
    AS shift_rank
FROM (
    SELECT measure, count(fraud) AS card_count, avg(fraud) AS fraud_mean,
        avg(normal) AS normal_mean,
        avg(fraud - normal) / nullif(stddev_samp(fraud - normal), 0) AS standardized_shift
    FROM (SELECT unnest(['amount', 'international', 'online', 'night', 'unusual_category'])
        AS measure)
    LEFT JOIN cards USING (measure)
    GROUP BY measure)
