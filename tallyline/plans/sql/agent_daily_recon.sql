-- with: req, led, appr, tops, credits_once
WITH q AS (SELECT client_id, log_day AS day, count(*) AS request_count,
                  coalesce(SUM(amount) FILTER (WHERE processing_status = 'S'), 0) AS success_amount
           FROM req WHERE agg_id = 'BANK_A' GROUP BY client_id, log_day),
pairs AS (SELECT DISTINCT retailer_id, ret_wallet_id FROM wallet_owners WHERE ret_wallet_id IS NOT NULL),
l AS (SELECT p.retailer_id AS client_id, CAST(timezone('UTC', c.transfer_date) AS DATE) AS day,
             SUM(c.amount_transferred) AS amount
      FROM credits_once c JOIN pairs p ON c.retailer_wallet_id = p.ret_wallet_id
      WHERE c.comments = 'Wallet credit by BANK_A deposit card' GROUP BY 1, 2),
a AS (SELECT DISTINCT identificationnumber, status, txn_date_time, accept_date_time, client_id, reason, txn_day
      FROM appr WHERE status = 'Accept' AND contains(identificationnumber, 'CDM')),
t AS (SELECT a.client_id, a.txn_day AS day, SUM(tp.amount) AS amount
      FROM a JOIN tops tp ON tp.source_tid = a.identificationnumber AND tp.day = a.txn_day GROUP BY 1, 2)
SELECT q.client_id, q.day, q.request_count, CAST(q.success_amount AS DECIMAL(28,2)) AS success_amount,
       CAST(coalesce(l.amount, 0) AS DECIMAL(28,2)) AS ledger_amount,
       CAST(coalesce(t.amount, 0) AS DECIMAL(28,2)) AS topup_amount,
       CAST(q.success_amount - coalesce(l.amount, 0) - coalesce(t.amount, 0) AS DECIMAL(28,2)) AS diff
FROM q LEFT JOIN l ON l.client_id = q.client_id AND l.day = q.day
LEFT JOIN t ON t.client_id = q.client_id AND t.day = q.day
