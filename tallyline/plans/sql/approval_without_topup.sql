SELECT identificationnumber, count(*) AS approval_rows, timezone('UTC', min(accept_date_time)) AS first_accepted_at
FROM limit_approvals a
WHERE status = 'Accept' AND contains(identificationnumber, 'CDM')
  AND NOT EXISTS (SELECT 1 FROM limit_topups t WHERE t.source_tid = a.identificationnumber)
GROUP BY identificationnumber
