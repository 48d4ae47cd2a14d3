-- with: appr, tops
WITH a AS (
  SELECT DISTINCT accept_date_time, status, identificationnumber, client_id, reason, txn_date_time
  FROM appr
  WHERE status = 'Accept' AND contains(identificationnumber, 'CDM')
    AND txn_day BETWEEN DATE '2024-01-01' AND DATE '2024-01-31'),
u AS (
  SELECT r.agg_id, r.log_id, t.txn_date_time, r.trans_type, SUM(t.amount) AS amount
  FROM tops t JOIN deposit_requests r ON t.source_tid = r.log_id
  WHERE contains(t.source_tid, 'CDM') AND t.day BETWEEN DATE '2024-01-01' AND DATE '2024-01-31'
  GROUP BY r.agg_id, r.log_id, t.txn_date_time, r.trans_type)
SELECT u.log_id, CAST(u.amount AS DECIMAL(28,2)) AS amount, a.status, u.agg_id AS reason, u.trans_type
FROM a JOIN u ON a.identificationnumber = u.log_id
