-- One profile per card, with standardized codes.
SELECT * REPLACE (
    lower(trim(income_bracket, ' ')) AS income_bracket,
    upper(trim(home_country, ' ')) AS home_country,
    [lower(trim(code, ' ')) FOR code IN typical_categories] AS typical_categories)
FROM customer_profiles
QUALIFY row_number() OVER (PARTITION BY card_id ORDER BY customer_id) = 1
