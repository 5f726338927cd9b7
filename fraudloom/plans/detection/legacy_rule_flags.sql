-- uses: rule_hits, unique_sessions
SELECT *, over_limit OR blocked_country OR high_velocity OR location_mismatch AS is_flagged
FROM (
    SELECT txn_id, coalesce(amount > 1000, false) AS over_limit,
        coalesce(country = 'ZZ', false) AS blocked_country, velocity AS high_velocity,
        EXISTS (FROM unique_sessions s WHERE s.txn_id = t.txn_id AND s.ip_country <> t.country)
            AS location_mismatch
    FROM rule_hits t)
