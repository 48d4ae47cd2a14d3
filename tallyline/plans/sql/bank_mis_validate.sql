-- with: bank_conformed
SELECT source_file, any_value(business_date) AS business_date,
       CAST(try_strptime(NULLIF(regexp_extract(source_file, '(?:^|/)([0-9]{4}/[0-9]{2}/[0-9]{2})/', 1), ''), '%Y/%m/%d') AS DATE) AS folder_date,
       count(*) AS row_count,
       count(*) FILTER (WHERE transaction_amount IS NULL) AS bad_amount,
       count(*) FILTER (WHERE transaction_date IS NULL) AS bad_date,
       count(*) FILTER (WHERE transaction_id IS NULL) AS blank_transaction_id,
       count(*) FILTER (WHERE transaction_date IS NOT NULL AND CAST(transaction_date AS DATE) <> business_date) AS off_day
FROM bank_conformed GROUP BY source_file
