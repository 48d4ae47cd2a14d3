SELECT r.log_id, timezone('UTC', r.logged_at) AS logged_at, timezone('UTC', c.first_credit_at) AS first_credit_at,
       CAST((epoch_us(c.first_credit_at) - epoch_us(r.logged_at)) / 1000000.0 AS DOUBLE) AS latency_seconds
FROM (SELECT log_id, min(log_date_time) AS logged_at FROM deposit_requests
      WHERE agg_id = 'BANK_A' AND processing_status = 'S' GROUP BY log_id) r
JOIN (SELECT unique_identification_no, min(transfer_date) AS first_credit_at FROM wallet_ledger
      WHERE comments = 'Wallet credit by BANK_A deposit card' GROUP BY unique_identification_no) c
  ON r.log_id = c.unique_identification_no
