-- with: req
SELECT DATE '2024-01-22' AS day, CAST(SUM(amount) AS DECIMAL(28,2)) AS amount, 'BANK_A' AS agg_id,
       processing_status, processing_desc
FROM req WHERE agg_id = 'BANK_A' AND log_day = DATE '2024-01-22'
GROUP BY processing_status, processing_desc
