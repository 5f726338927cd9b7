-- uses: landed_csv_lines
SELECT * EXCLUDE (field_count, is_number),
    CASE WHEN field_count <> 10 THEN ['field_count'] ELSE [rule FOR rule IN [
        CASE WHEN txn_id IS NULL THEN 'missing_txn_id' END,
        CASE WHEN txn_time IS NULL THEN 'bad_time' END,
        CASE WHEN card_id IS NULL THEN 'missing_card_id' END,
        CASE WHEN NOT is_number THEN 'bad_amount'
            WHEN amount IS NULL OR amount <= 0 OR amount > 100000 THEN 'amount_range' END
    ] IF rule IS NOT NULL] END AS failed_rules
FROM (
    SELECT f[1] AS txn_id,
        CASE WHEN regexp_full_match(f[2], '\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d')
            THEN try_strptime(replace(f[2], 'T', ' '), '%Y-%m-%d %H:%M:%S') END AS txn_time,
        f[3] AS card_id, f[4] AS merchant_id,
        coalesce(regexp_full_match(f[5], '[+-]?(\d+\.?\d*|\.\d+)'), false) AS is_number,
        CASE WHEN is_number THEN try_cast(f[5] AS DECIMAL(12, 2)) END AS amount,
        upper(f[6]) AS currency, lower(f[7]) AS merchant_category, upper(f[8]) AS country,
        lower(f[9]) AS channel,
        CASE lower(f[10]) WHEN 'true' THEN true WHEN 'false' THEN false END AS is_international,
        len(f) AS field_count, file_name, raw_line, delivered_at
    FROM (
        SELECT *, [nullif(trim(field, ' '), '') FOR field IN fields] AS f
        FROM landed_csv_lines
        WHERE dataset = 'transactions'))
