-- with: req
SELECT log_id, log_ts AS log_date_time, max(txn_date) AS txn_date, max(agg_id) AS agg_id, max(amount) AS amount,
       CAST(datediff('day', max(txn_date), any_value(log_day)) AS INTEGER) AS days_late
FROM req WHERE log_day > txn_date GROUP BY log_id, log_ts
