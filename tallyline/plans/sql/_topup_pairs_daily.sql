-- with: appr, tops
SELECT u.log_id, u.amount, a.status, u.agg_id AS reason, u.trans_type, u.day
FROM (SELECT DISTINCT accept_date_time, status, identificationnumber, client_id, reason, txn_date_time, txn_day
      FROM appr WHERE status = 'Accept' AND contains(identificationnumber, 'CDM')) a
JOIN (SELECT r.agg_id, r.log_id, t.txn_date_time, r.trans_type, t.day, SUM(t.amount) AS amount
      FROM tops t JOIN deposit_requests r ON t.source_tid = r.log_id
      WHERE contains(t.source_tid, 'CDM')
      GROUP BY r.agg_id, r.log_id, t.txn_date_time, r.trans_type, t.day) u
  ON a.identificationnumber = u.log_id AND a.txn_day = u.day
