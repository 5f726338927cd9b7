SELECT 'report_transaction' AS relation, report_id AS record_id, txn_id AS missing_id
FROM fraud_reports ANTI JOIN card_transactions USING (txn_id)
UNION
SELECT 'session_transaction', session_id, txn_id
FROM device_fingerprints ANTI JOIN card_transactions USING (txn_id)
UNION
SELECT 'transaction_card', txn_id, card_id
FROM card_transactions ANTI JOIN customer_profiles USING (card_id)
UNION
SELECT 'transaction_merchant', txn_id, merchant_id
FROM card_transactions ANTI JOIN merchant_directory USING (merchant_id)
