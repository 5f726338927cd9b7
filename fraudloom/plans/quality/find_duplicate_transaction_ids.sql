SELECT txn_id, txn_time::DATE AS txn_date, count(*) AS row_count,
    (amount * (count(*) - 1))::DECIMAL(22, 2) AS excess_amount
FROM card_transactions
GROUP BY txn_id, txn_time, amount
HAVING count(*) > 1
