SELECT *, timezone('UTC', txn_date_time) AS ts, CAST(timezone('UTC', txn_date_time) AS DATE) AS day
FROM limit_topups
