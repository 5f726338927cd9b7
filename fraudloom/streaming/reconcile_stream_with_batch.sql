-- uses: stream_score_transactions, score_transactions_batch
WITH begin AS (SELECT min(arrived_at)::DATE FROM transaction_topic),
live AS (FROM stream_score_transactions WHERE txn_time::DATE >= (FROM begin)),
stored AS (FROM score_transactions_batch WHERE txn_time::DATE >= (FROM begin))
SELECT txn_id, coalesce(b.txn_time::DATE, s.txn_time::DATE) AS txn_date,
    s.triggered_rules AS stream_rules, b.triggered_rules AS batch_rules,
    CASE WHEN stream_rules = batch_rules THEN 'agree'
        WHEN len(stream_rules) > 0 AND len(batch_rules) > 0 THEN 'differ'
        WHEN len(stream_rules) > 0 THEN 'stream_only' ELSE 'batch_only' END AS outcome
FROM live s FULL JOIN stored b USING (txn_id)
WHERE len(s.triggered_rules) > 0 OR len(b.triggered_rules) > 0
