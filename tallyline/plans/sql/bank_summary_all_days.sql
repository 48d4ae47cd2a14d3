-- with: bank_daily
SELECT business_date AS day, CAST(SUM(transaction_amount) AS DECIMAL(28,2)) AS amount,
       count(*) AS row_count
FROM bank_daily GROUP BY business_date
