-- uses: labelled_payments
SELECT * FROM labelled_payments WHERE card_id IS NOT NULL AND txn_time IS NOT NULL
