-- with: bank_staged, settled_at
WITH reported AS (
  SELECT r.log_id, b.*
  FROM (SELECT DISTINCT * FROM bank_staged) b
  JOIN (SELECT DISTINCT log_id, ref_no FROM deposit_requests) r ON r.ref_no = b.transaction_id),
events AS (
  SELECT log_id, timezone('UTC', log_date_time) AS event_at, 'logged' AS event, processing_status AS detail, amount
  FROM (SELECT DISTINCT * FROM deposit_requests)
  UNION ALL
  SELECT identificationnumber, timezone('UTC', coalesce(accept_date_time, txn_date_time)), 'approval', status, NULL
  FROM (SELECT DISTINCT * FROM limit_approvals)
  UNION ALL
  SELECT source_tid, timezone('UTC', txn_date_time), 'topup', NULL, amount FROM (SELECT DISTINCT * FROM limit_topups)
  UNION ALL
  SELECT unique_identification_no, timezone('UTC', transfer_date), 'posting', comments, amount_transferred
  FROM (SELECT DISTINCT * FROM wallet_ledger)
  UNION ALL
  SELECT log_id, transaction_date, 'reported', source_file, transaction_amount FROM reported
  UNION ALL
  SELECT r.log_id, s.paid_at, 'settled', i.source_file, i.settled_amount
  FROM (SELECT DISTINCT * FROM bank_settlement_items) i
  JOIN (SELECT DISTINCT log_id, source_file, sheet_row FROM reported) r USING (source_file, sheet_row)
  LEFT JOIN settled_at s USING (deposit_day, batch_no))
SELECT log_id, row_number() OVER (PARTITION BY log_id ORDER BY event_at ASC NULLS LAST, event, detail ASC NULLS LAST,
                                  amount ASC NULLS LAST) AS event_no, event_at, event, detail, amount
FROM events WHERE log_id IN (SELECT log_id FROM deposit_requests)
