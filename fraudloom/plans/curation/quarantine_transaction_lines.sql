-- uses: landed_transactions
SELECT file_name, raw_line, failed_rules FROM landed_transactions WHERE len(failed_rules) > 0
