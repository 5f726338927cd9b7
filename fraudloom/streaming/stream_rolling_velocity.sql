-- uses: first_arrivals
SELECT t.txn_id, t.card_id, t.txn_time, count(*) AS txn_count,
    coalesce(sum(e.amount), 0)::DECIMAL(22, 2) AS amount_sum
FROM first_arrivals t
JOIN first_arrivals e ON e.card_id = t.card_id AND e.arrival <= t.arrival
    AND e.txn_time BETWEEN t.txn_time - INTERVAL 600 SECONDS AND t.txn_time
GROUP BY t.txn_id, t.card_id, t.txn_time
HAVING count(*) > 5
