-- uses: burst_sessions
SELECT card_id, start_time, end_time, txn_count, total_amount FROM burst_sessions
