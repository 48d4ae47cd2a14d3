-- with: bank_dedup
SELECT CAST(transaction_date AS DATE) AS day, CAST(SUM(transaction_amount) AS DECIMAL(28,2)) AS amount,
       count(*) AS row_count,
       count(*) FILTER (WHERE business_date > CAST(transaction_date AS DATE)) AS late_rows
FROM bank_dedup GROUP BY CAST(transaction_date AS DATE)
