SELECT source_tid, count(*) AS topup_rows, CAST(SUM(amount) AS DECIMAL(28,2)) AS total_amount,
       timezone('UTC', min(txn_date_time)) AS first_paid_at, timezone('UTC', max(txn_date_time)) AS last_paid_at
FROM limit_topups GROUP BY source_tid HAVING count(*) > 1
