-- uses: landed_profiles
WITH incoming AS (
    SELECT * EXCLUDE (delivery_id, delivered_at, place) FROM landed_profiles
    WHERE customer_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY delivery_id DESC, place DESC) = 1),
changed AS (FROM incoming EXCEPT FROM customer_profiles)
SELECT *, if(customer_id IN (SELECT customer_id FROM customer_profiles), 'updated', 'inserted')
    AS change_type
FROM changed
UNION ALL
SELECT *, 'unchanged' FROM customer_profiles ANTI JOIN changed USING (customer_id)
