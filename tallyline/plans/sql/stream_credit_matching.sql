WITH r AS (SELECT log_id, min(log_date_time) AS logged_at FROM deposit_requests
           WHERE agg_id = 'BANK_A' AND processing_status = 'S' GROUP BY log_id),
c AS (SELECT DISTINCT ledger_entry_id, unique_identification_no, transfer_date, amount_transferred
      FROM wallet_ledger WHERE comments = 'Wallet credit by BANK_A deposit card')
SELECT r.log_id, timezone('UTC', r.logged_at) AS logged_at, count(c.ledger_entry_id) AS matched_postings,
       CAST(coalesce(SUM(c.amount_transferred), 0) AS DECIMAL(28,2)) AS matched_amount
FROM r LEFT JOIN c ON c.unique_identification_no = r.log_id
 AND c.transfer_date >= r.logged_at AND c.transfer_date <= r.logged_at + INTERVAL 48 HOUR
GROUP BY r.log_id, r.logged_at
