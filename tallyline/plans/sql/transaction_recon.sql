-- with: req, led, appr, tops, bank_staged
WITH r AS (
  SELECT log_id, ref_no, txn_date, client_id, agg_id, processing_status, processing_desc,
         SUM(amount) AS request_amount
  FROM req WHERE agg_id = 'BANK_A' AND log_day BETWEEN DATE '2024-01-01' AND DATE '2024-01-31'
  GROUP BY log_id, ref_no, txn_date, client_id, agg_id, processing_status, processing_desc),
l AS (
  SELECT l.unique_identification_no AS l_id, SUM(l.amount_transferred) AS ledger_amount
  FROM led l JOIN wallet_owners o ON l.retailer_wallet_id = o.ret_wallet_id
  WHERE l.comments = 'Wallet credit by BANK_A deposit card'
    AND l.day BETWEEN DATE '2024-01-01' AND DATE '2024-01-31'
  GROUP BY l.unique_identification_no, o.retailer_id, l.transfer_date, l.trans_type),
a AS (
  SELECT DISTINCT accept_date_time, status, identificationnumber, client_id, reason, txn_date_time
  FROM appr WHERE status = 'Accept' AND contains(identificationnumber, 'CDM')
    AND txn_day BETWEEN DATE '2024-01-01' AND DATE '2024-01-31'),
u AS (
  SELECT r.agg_id, r.log_id, t.txn_date_time, r.trans_type, SUM(t.amount) AS amount
  FROM tops t JOIN deposit_requests r ON t.source_tid = r.log_id
  WHERE contains(t.source_tid, 'CDM') AND t.day BETWEEN DATE '2024-01-01' AND DATE '2024-01-31'
  GROUP BY r.agg_id, r.log_id, t.txn_date_time, r.trans_type),
t AS (
  SELECT u.log_id AS t_log_id, u.amount AS topup_amount, a.status AS topup_status,
         u.agg_id AS topup_reason, u.trans_type
  FROM a JOIN u ON a.identificationnumber = u.log_id),
b AS (
  SELECT transaction_id AS bank_transaction_id, cdm_card_num AS bank_card_no,
         transaction_amount AS bank_amount FROM (
    SELECT *, row_number() OVER (PARTITION BY cdm_card_num, date_trunc('second', transaction_date)
                                 ORDER BY transaction_date ASC NULLS LAST, transaction_id ASC NULLS LAST,
                                          transaction_amount ASC NULLS LAST, request_id ASC NULLS LAST,
                                          source_file ASC NULLS LAST, sheet_row ASC NULLS LAST) AS rn
    FROM bank_staged
    WHERE business_date BETWEEN DATE '2024-01-01' AND DATE '2024-01-31'
      AND CAST(transaction_date AS DATE) BETWEEN DATE '2024-01-01' AND DATE '2024-01-31')
  WHERE rn = 1)
SELECT r.log_id, b.bank_transaction_id, r.txn_date, r.client_id, t.trans_type, r.agg_id,
       r.processing_status, r.processing_desc, t.topup_status, t.topup_reason, b.bank_card_no,
       CAST(r.request_amount AS DECIMAL(28,2)) AS request_amount,
       CAST(coalesce(l.ledger_amount, 0) AS DECIMAL(28,2)) AS ledger_amount,
       CAST(coalesce(t.topup_amount, 0) AS DECIMAL(28,2)) AS topup_amount,
       CAST(coalesce(b.bank_amount, 0) AS DECIMAL(28,2)) AS bank_amount,
       CAST(coalesce(r.request_amount, 0) - coalesce(l.ledger_amount, 0) AS DECIMAL(28,2)) AS diff_ledger,
       CAST(coalesce(r.request_amount, 0) - coalesce(t.topup_amount, 0) AS DECIMAL(28,2)) AS diff_topup,
       CAST(coalesce(r.request_amount, 0) - coalesce(b.bank_amount, 0) AS DECIMAL(28,2)) AS diff_bank
FROM r FULL JOIN l ON r.log_id = l.l_id
LEFT JOIN t ON r.log_id = t.t_log_id
LEFT JOIN b ON r.ref_no = b.bank_transaction_id
