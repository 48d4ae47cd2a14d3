-- with: bank_staged
SELECT source_file, sheet_row, transaction_id, transaction_amount, CAST(transaction_date AS DATE) AS deposit_day,
       business_date, CAST(datediff('day', CAST(transaction_date AS DATE), business_date) AS INTEGER) AS days_late
FROM bank_staged WHERE CAST(transaction_date AS DATE) < business_date
