-- uses: labelled_payments, card_profiles
SELECT *, false_positives / nullif(sum(false_positives) OVER (), 0) AS false_positive_share
FROM (
    SELECT coalesce(nullif(p.income_bracket, ''), 'unknown') AS income_bracket,
        CASE WHEN account_age_months < 12 THEN 'new'
            WHEN account_age_months >= 12 THEN 'established' ELSE 'unknown' END AS tenure,
        count(*) AS txn_count, count(*) FILTER (is_flagged AND is_fraud) AS true_positives,
        count(*) FILTER (is_flagged AND NOT is_fraud) AS false_positives,
        true_positives / nullif(true_positives + false_positives, 0) AS flag_precision,
        false_positives / nullif(count(*) FILTER (NOT is_fraud), 0) AS false_positive_rate
    FROM labelled_payments LEFT JOIN card_profiles p USING (card_id)
    GROUP BY 1, 2)
