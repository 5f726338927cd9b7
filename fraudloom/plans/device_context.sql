-- uses: unique_sessions
SELECT txn_id, count(*) AS session_count, bool_or(is_vpn) AS any_vpn,
    bool_and(is_known_device) AS all_known, max(login_attempt_count) AS max_login_attempts
FROM unique_sessions
GROUP BY txn_id
