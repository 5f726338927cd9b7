SELECT * REPLACE (
        coalesce(nullif(lower(trim(income_bracket, ' ')), ''), 'unknown') AS income_bracket,
        nullif(upper(trim(home_country, ' ')), '') AS home_country,
        coalesce(list_sort(list_distinct(
            [nullif(lower(trim(code, ' ')), '') FOR code IN typical_categories])), [])
            AS typical_categories),
    coalesce(trim(income_bracket, ' '), '') = '' AS income_was_null
FROM customer_profiles
