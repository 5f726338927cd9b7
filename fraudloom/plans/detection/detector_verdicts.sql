-- uses: rule_hits
SELECT channel, amount, is_fraud,
    unnest(['over_spend', 'velocity', 'domestic_only', 'any_rule', 'current']) AS detector,
    unnest([over_spend, velocity, domestic_only, over_spend OR velocity OR domestic_only,
        is_flagged])
        AS flagged
FROM rule_hits
