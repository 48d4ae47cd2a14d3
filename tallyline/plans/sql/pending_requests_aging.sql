SELECT log_id, max(agg_id) AS agg_id, max(amount) AS amount,
       timezone('UTC', min(log_date_time)) AS first_logged_at,
       CAST(floor((epoch_us(TIMESTAMPTZ '2024-02-01 00:00:00+00') - epoch_us(min(log_date_time))) / 3600000000.0) AS BIGINT) AS age_hours
FROM deposit_requests GROUP BY log_id
HAVING NOT bool_or(coalesce(processing_status IN ('S', 'F'), false))
