-- with: req, led, topup_pairs_daily, bank_daily
WITH r AS (
  SELECT log_day AS day, log_id, ref_no, txn_date, client_id, agg_id, processing_status, processing_desc,
         SUM(amount) AS request_amount
  FROM req WHERE agg_id = 'BANK_A' AND log_day BETWEEN DATE '2024-01-01' AND DATE '2024-01-31'
  GROUP BY log_day, log_id, ref_no, txn_date, client_id, agg_id, processing_status, processing_desc),
l AS (
  SELECT l.day, l.unique_identification_no AS l_id, SUM(l.amount_transferred) AS ledger_amount
  FROM led l JOIN wallet_owners o ON l.retailer_wallet_id = o.ret_wallet_id
  WHERE l.comments = 'Wallet credit by BANK_A deposit card'
    AND l.day BETWEEN DATE '2024-01-01' AND DATE '2024-01-31'
  GROUP BY l.day, l.unique_identification_no, o.retailer_id, l.transfer_date, l.trans_type),
rl AS (
  SELECT coalesce(r.day, l.day) AS report_day, r.*, l.ledger_amount
  FROM r FULL JOIN l ON r.log_id = l.l_id AND r.day = l.day),
t AS (
  SELECT day, log_id AS t_log_id, amount AS topup_amount, status AS topup_status,
         reason AS topup_reason, trans_type
  FROM topup_pairs_daily),
b AS (
  SELECT business_date AS day, transaction_id AS bank_transaction_id, cdm_card_num AS bank_card_no,
         transaction_amount AS bank_amount
  FROM bank_daily)
SELECT rl.report_day, rl.log_id, b.bank_transaction_id, rl.txn_date, rl.client_id, t.trans_type, rl.agg_id,
       rl.processing_status, rl.processing_desc, t.topup_status, t.topup_reason, b.bank_card_no,
       CAST(rl.request_amount AS DECIMAL(28,2)) AS request_amount,
       CAST(coalesce(rl.ledger_amount, 0) AS DECIMAL(28,2)) AS ledger_amount,
       CAST(coalesce(t.topup_amount, 0) AS DECIMAL(28,2)) AS topup_amount,
       CAST(coalesce(b.bank_amount, 0) AS DECIMAL(28,2)) AS bank_amount,
       CAST(coalesce(rl.request_amount, 0) - coalesce(rl.ledger_amount, 0) AS DECIMAL(28,2)) AS diff_ledger,
       CAST(coalesce(rl.request_amount, 0) - coalesce(t.topup_amount, 0) AS DECIMAL(28,2)) AS diff_topup,
       CAST(coalesce(rl.request_amount, 0) - coalesce(b.bank_amount, 0) AS DECIMAL(28,2)) AS diff_bank
FROM rl LEFT JOIN t ON rl.log_id = t.t_log_id AND rl.report_day = t.day
LEFT JOIN b ON rl.ref_no = b.bank_transaction_id AND rl.report_day = b.day
