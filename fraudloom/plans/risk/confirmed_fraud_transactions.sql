-- uses: unique_reports
SELECT DISTINCT * FROM card_transactions
WHERE txn_id IN (SELECT txn_id FROM unique_reports WHERE resolution = 'confirmed_fraud')
