SELECT source_file, sheet_row,
       NULLIF(trim(request_id), '') AS request_id,
       NULLIF(trim(cdm_card_num), '') AS cdm_card_num,
       NULLIF(trim(transaction_id), '') AS transaction_id,
       CASE WHEN regexp_matches(replace(trim(transaction_amount), ',', ''), '^[+-]?[0-9]+(\.[0-9]+)?$')
            THEN TRY_CAST(replace(trim(transaction_amount), ',', '') AS DECIMAL(18,2)) END AS transaction_amount,
       CASE WHEN regexp_matches(trim(transaction_date), '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$')
                 THEN try_strptime(trim(transaction_date), '%Y-%m-%d %H:%M:%S')
            WHEN regexp_matches(trim(transaction_date), '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}$')
                 THEN try_strptime(trim(transaction_date), '%Y-%m-%d %H:%M:%S.%g')
            WHEN regexp_matches(trim(transaction_date), '^[0-9]{2}-[0-9]{2}-[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}$')
                 THEN try_strptime(trim(transaction_date), '%d-%m-%Y %H:%M:%S')
            WHEN regexp_matches(trim(transaction_date), '^[0-9]+(\.[0-9]+)?$')
                 THEN epoch_ms(CAST(-2209161600000 + round(CAST(trim(transaction_date) AS DECIMAL(30,12)) * 86400000, 0) AS BIGINT))
       END AS transaction_date,
       CASE WHEN regexp_matches(trim(fncl_posted_date), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
            THEN CAST(try_strptime(trim(fncl_posted_date), '%Y-%m-%d') AS TIMESTAMP) END AS fncl_posted_date,
       NULLIF(trim(time_of_deposit), '') AS time_of_deposit,
       CAST(try_strptime(NULLIF(regexp_extract(source_file, '([0-9]{8})_[^_/]*$', 1), ''), '%Y%m%d') AS DATE) AS business_date
FROM bank_mis_rows
