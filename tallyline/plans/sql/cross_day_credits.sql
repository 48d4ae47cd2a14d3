-- with: credits_once
SELECT c.ledger_entry_id, r.log_id, CAST(timezone('UTC', r.first_logged) AS DATE) AS request_day,
       CAST(timezone('UTC', c.transfer_date) AS DATE) AS credit_day,
       CAST(datediff('day', CAST(timezone('UTC', r.first_logged) AS DATE), CAST(timezone('UTC', c.transfer_date) AS DATE)) AS INTEGER) AS day_gap,
       c.amount_transferred
FROM credits_once c
JOIN (SELECT log_id, min(log_date_time) AS first_logged FROM deposit_requests GROUP BY log_id) r
  ON c.unique_identification_no = r.log_id
WHERE c.comments = 'Wallet credit by BANK_A deposit card'
  AND CAST(timezone('UTC', r.first_logged) AS DATE) <> CAST(timezone('UTC', c.transfer_date) AS DATE)
