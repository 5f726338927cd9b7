-- uses: detector_verdicts
SELECT *, (max(total_cost) FILTER (detector = 'current') OVER () - total_cost)::DECIMAL(22, 2)
    AS saving
FROM (
    SELECT detector, count(*) FILTER (flagged AND is_fraud) AS caught_count,
        count(*) FILTER (flagged AND NOT is_fraud) AS false_positives,
        coalesce(sum(amount) FILTER (flagged AND is_fraud), 0)::DECIMAL(22, 2) AS prevented_amount,
        coalesce(sum(amount) FILTER (NOT flagged AND is_fraud), 0)::DECIMAL(22, 2) AS missed_amount,
        (3.50 * false_positives)::DECIMAL(22, 2) AS review_cost,
        (review_cost + missed_amount)::DECIMAL(22, 2) AS total_cost
    FROM (SELECT unnest(['over_spend', 'velocity', 'domestic_only', 'any_rule', 'current'])
        AS detector)
    LEFT JOIN detector_verdicts USING (detector)
    GROUP BY detector)
