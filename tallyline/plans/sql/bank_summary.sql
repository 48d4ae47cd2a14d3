-- with: bank_daily
SELECT CAST(SUM(transaction_amount) AS DECIMAL(28,2)) AS amount, business_date AS day
FROM bank_daily WHERE business_date = DATE '2024-01-22'
GROUP BY business_date
