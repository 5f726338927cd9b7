-- uses: rule_hits, legacy_rule_flags
SELECT txn_id, card_id, txn_time, amount,
    list_where(
        ['over_spend', 'velocity', 'domestic_only', 'over_limit', 'blocked_country',
            'location_mismatch', 'current_engine'],
        [over_spend, velocity, domestic_only, over_limit, blocked_country,
            location_mismatch, rule_hits.is_flagged]) AS raised_by
FROM rule_hits JOIN legacy_rule_flags USING (txn_id)
WHERE len(raised_by) > 0
