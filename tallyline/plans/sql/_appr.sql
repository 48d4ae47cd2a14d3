SELECT *, CAST(timezone('UTC', txn_date_time) AS DATE) AS txn_day
FROM limit_approvals
