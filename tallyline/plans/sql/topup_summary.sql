-- with: topup_pairs_daily
SELECT CAST(SUM(amount) AS DECIMAL(28,2)) AS amount, status AS topup_status, reason AS topup_reason
FROM topup_pairs_daily WHERE day = DATE '2024-01-22' AND reason = 'BANK_A'
GROUP BY status, reason
