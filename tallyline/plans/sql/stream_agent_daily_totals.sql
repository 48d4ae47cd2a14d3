-- with: req
SELECT client_id, log_day AS day, count(*) AS request_count,
       count(*) FILTER (WHERE processing_status = 'S') AS success_count,
       CAST(coalesce(SUM(amount) FILTER (WHERE processing_status = 'S'), 0) AS DECIMAL(28,2)) AS success_amount
FROM req WHERE agg_id = 'BANK_A' GROUP BY client_id, log_day
