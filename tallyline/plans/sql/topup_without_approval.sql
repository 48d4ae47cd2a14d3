SELECT topup_id, source_tid, amount, timezone('UTC', txn_date_time) AS txn_date_time
FROM limit_topups t
WHERE contains(source_tid, 'CDM')
  AND NOT EXISTS (SELECT 1 FROM limit_approvals a WHERE a.identificationnumber = t.source_tid AND a.status = 'Accept')
