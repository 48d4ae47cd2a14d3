-- with: req
SELECT log_day AS day, agg_id, processing_status, processing_desc,
       CAST(SUM(amount) AS DECIMAL(28,2)) AS amount, count(*) AS request_count
FROM req GROUP BY log_day, agg_id, processing_status, processing_desc
