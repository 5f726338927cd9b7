-- uses: curate_transactions
SELECT DISTINCT *, txn_time::DATE AS txn_date, false AS is_appended FROM card_transactions
UNION ALL
SELECT *, true FROM curate_transactions ANTI JOIN card_transactions USING (txn_id)
