-- uses: stream_score_transactions
SELECT txn_id, card_id AS record_key, card_id, triggered_rules, risk_score, recommended_action
FROM stream_score_transactions
WHERE len(triggered_rules) > 0
