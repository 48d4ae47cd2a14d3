-- with: req
SELECT card_no, log_day AS day, count(*) AS deposit_count,
       CAST(coalesce(SUM(amount), 0) AS DECIMAL(28,2)) AS total_amount,
       count(*) > 10 AS over_count, coalesce(SUM(amount), 0) > 200000.00 AS over_amount
FROM req WHERE agg_id = 'BANK_A' AND processing_status = 'S' AND card_no IS NOT NULL
GROUP BY card_no, log_day
HAVING count(*) > 10 OR coalesce(SUM(amount), 0) > 200000.00
