-- uses: labelled_payments, device_context
SELECT a AS vpn_fraud, b AS vpn_other, c AS direct_fraud, d AS direct_other,
    (a::HUGEINT * d - b::HUGEINT * c)
        / nullif(sqrt((a + b)::DOUBLE * (c + d) * (a + c) * (b + d)), 0) AS phi,
    (a / nullif(a + b, 0)) / (nullif(a + c, 0) / (a + b + c + d)) AS lift,
    (a + 0.5::DOUBLE) * (d + 0.5) / ((b + 0.5::DOUBLE) * (c + 0.5)) AS odds_ratio
FROM (
    SELECT count(*) FILTER (any_vpn AND is_fraud) AS a,
        count(*) FILTER (any_vpn AND NOT is_fraud) AS b,
        count(*) FILTER (NOT any_vpn AND is_fraud) AS c,
        count(*) FILTER (NOT any_vpn AND NOT is_fraud) AS d
    FROM labelled_payments JOIN device_context USING (txn_id))
