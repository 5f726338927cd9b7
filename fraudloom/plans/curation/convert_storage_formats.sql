SELECT unnest(['csv', 'json', 'parquet']) AS storage_format, * FROM card_transactions
