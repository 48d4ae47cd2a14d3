SELECT *, timezone('UTC', log_date_time) AS log_ts, CAST(timezone('UTC', log_date_time) AS DATE) AS log_day
FROM deposit_requests
