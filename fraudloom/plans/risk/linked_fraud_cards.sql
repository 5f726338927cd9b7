-- uses: placed_payments
WITH RECURSIVE victims AS (
    SELECT merchant_id, txn_time::DATE AS day,
        unnest(list(DISTINCT card_id) FILTER (is_fraud)) AS card
    FROM placed_payments
    WHERE merchant_id IS NOT NULL
    GROUP BY merchant_id, day
    HAVING count(DISTINCT card_id) FILTER (is_fraud) > 1 AND 2 * count(*)
        FILTER (is_fraud) >= count(*)),
links AS (SELECT a.card, b.card AS other FROM victims a JOIN victims b USING (merchant_id, day)),
reach AS (
    SELECT card, other FROM links
    UNION
    SELECT r.card, l.other FROM reach r JOIN links l ON l.card = r.other)
SELECT card AS card_id, min(other) AS case_id, count(*) AS case_size,
    (SELECT count(*) FROM victims v WHERE v.card = reach.card) AS hotspot_count
FROM reach
GROUP BY card
