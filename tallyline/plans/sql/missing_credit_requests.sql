SELECT log_id, timezone('UTC', min(log_date_time)) AS first_logged_at, count(*) AS row_count
FROM deposit_requests r
GROUP BY log_id
HAVING bool_or(coalesce(agg_id = 'BANK_A' AND processing_status = 'S', false))
   AND NOT EXISTS (SELECT 1 FROM wallet_ledger l WHERE l.unique_identification_no = r.log_id
                   AND l.comments = 'Wallet credit by BANK_A deposit card')
   AND NOT EXISTS (SELECT 1 FROM limit_topups t WHERE t.source_tid = r.log_id
                   AND EXISTS (SELECT 1 FROM limit_approvals a WHERE a.identificationnumber = r.log_id AND a.status = 'Accept'))
