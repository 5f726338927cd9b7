SELECT customer_id, category, card_id, min(place)::INTEGER AS list_position
FROM customer_profiles
LEFT JOIN (
    FROM (
        SELECT customer_id, lower(trim(unnest(typical_categories), ' ')) AS category,
            generate_subscripts(typical_categories, 1) AS place
        FROM customer_profiles)
    WHERE category <> '') USING (customer_id)
GROUP BY ALL
