-- uses: landed_reports
FROM fraud_reports
UNION ALL BY NAME
FROM landed_reports ANTI JOIN fraud_reports USING (report_id) WHERE report_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY report_id ORDER BY delivery_id, place) = 1
