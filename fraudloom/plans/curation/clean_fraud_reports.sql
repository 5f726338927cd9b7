-- uses: unique_reports
SELECT *, [rule FOR rule IN [
    if(txn_id IS NOT NULL, NULL, 'missing_txn_id'),
    if(report_time IS NOT NULL, NULL, 'bad_time'),
    if(reported_by IN ('customer', 'bank', 'merchant'), NULL, 'bad_reporter'),
    if(fraud_type IN ('card_not_present', 'counterfeit', 'account_takeover', 'identity_theft'),
        NULL, 'bad_fraud_type'),
    if(amount_disputed > 0, NULL, 'bad_amount'),
    if(resolution IN ('confirmed_fraud', 'false_alarm'), NULL, 'bad_resolution')
] IF rule IS NOT NULL] AS failed_rules
FROM unique_reports
