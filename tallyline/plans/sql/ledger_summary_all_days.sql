-- with: led
SELECT day, comments, trans_type, CAST(SUM(amount_transferred) AS DECIMAL(28,2)) AS amount,
       count(*) AS posting_count
FROM led
WHERE comments IN ('Wallet credit by BANK_A deposit card', 'BANK_A deposit card charge',
                   'BANK_A deposit card charge-reversed')
GROUP BY day, comments, trans_type
