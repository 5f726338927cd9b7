-- uses: detector_verdicts
SELECT detector, channel, count(*) FILTER (flagged AND is_fraud) AS true_positives,
    count(*) FILTER (flagged AND NOT is_fraud) AS false_positives,
    count(*) FILTER (NOT flagged AND is_fraud) AS false_negatives,
    count(*) FILTER (NOT flagged AND NOT is_fraud) AS true_negatives,
    true_positives / nullif(true_positives + false_positives, 0) AS flag_precision,
    true_positives / nullif(true_positives + false_negatives, 0) AS flag_recall,
    2 * true_positives / nullif(2 * true_positives + false_positives + false_negatives, 0) AS f1
FROM detector_verdicts
GROUP BY detector, channel
