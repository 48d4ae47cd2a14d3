-- with: req, led, topup_pairs_daily, bank_daily
SELECT q.day, q.request_count, q.success_amount, q.failed_amount,
       CAST(coalesce(q.success_amount, 0) + coalesce(q.failed_amount, 0) AS DECIMAL(28,2)) AS net_request_amount,
       CAST(coalesce(l.amount, 0) AS DECIMAL(28,2)) AS ledger_amount,
       CAST(coalesce(t.amount, 0) AS DECIMAL(28,2)) AS topup_amount,
       CAST(coalesce(l.amount, 0) + coalesce(t.amount, 0) AS DECIMAL(28,2)) AS credited_amount,
       CAST(coalesce(b.amount, 0) AS DECIMAL(28,2)) AS bank_amount,
       CAST(coalesce(q.success_amount, 0) - (coalesce(l.amount, 0) + coalesce(t.amount, 0)) AS DECIMAL(28,2)) AS diff_credited,
       CAST(coalesce(q.success_amount, 0) + coalesce(q.failed_amount, 0) - coalesce(b.amount, 0) AS DECIMAL(28,2)) AS diff_bank
FROM (SELECT log_day AS day, count(*) AS request_count,
             CAST(SUM(amount) FILTER (WHERE processing_status = 'S') AS DECIMAL(28,2)) AS success_amount,
             CAST(SUM(amount) FILTER (WHERE processing_status = 'F') AS DECIMAL(28,2)) AS failed_amount
      FROM req WHERE agg_id = 'BANK_A' GROUP BY log_day) q
LEFT JOIN (SELECT day, SUM(amount_transferred) AS amount FROM led
           WHERE comments = 'Wallet credit by BANK_A deposit card' GROUP BY day) l ON l.day = q.day
LEFT JOIN (SELECT day, SUM(amount) AS amount FROM topup_pairs_daily GROUP BY day) t ON t.day = q.day
LEFT JOIN (SELECT business_date AS day, SUM(transaction_amount) AS amount FROM bank_daily
           GROUP BY business_date) b ON b.day = q.day
