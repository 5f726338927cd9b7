-- uses: landed_reports
SELECT report_id, txn_id, amount_disputed, resolution, chargeback_fee FROM landed_reports
