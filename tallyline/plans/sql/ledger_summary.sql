-- with: led
SELECT DATE '2024-01-22' AS day, comments, trans_type, CAST(SUM(amount_transferred) AS DECIMAL(28,2)) AS amount
FROM led
WHERE day = DATE '2024-01-22'
  AND comments IN ('Wallet credit by BANK_A deposit card', 'BANK_A deposit card charge',
                   'BANK_A deposit card charge-reversed')
GROUP BY comments, trans_type
