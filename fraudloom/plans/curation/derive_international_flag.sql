-- uses: labelled_payments, card_profiles
SELECT txn_id, nullif(t.country, '') AS country, nullif(p.home_country, '') AS home_country,
    nullif(t.country, '') <> nullif(p.home_country, '') AS derived_international,
    is_international AS stated_international,
    coalesce(derived_international <> is_international, false) AS is_mismatch
FROM labelled_payments t
LEFT JOIN card_profiles p USING (card_id)
