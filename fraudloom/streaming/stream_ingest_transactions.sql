-- uses: first_arrivals
SELECT * EXCLUDE (arrived_at, arrival) FROM first_arrivals
