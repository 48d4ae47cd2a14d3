-- with: bank_dedup, bank_daily
WITH s AS (
  SELECT CAST(regexp_extract(narration, '([0-9-]{10}) BATCH', 1) AS DATE) AS deposit_day,
         CAST(regexp_extract(narration, 'BATCH ([0-9]+)$', 1) AS BIGINT) AS batch_no, credit_amount
  FROM bank_statement_lines
  WHERE regexp_full_match(narration, 'CASH DEPOSIT SETTLEMENT [0-9]{4}-[0-9]{2}-[0-9]{2} BATCH [0-9]+')),
i AS (
  SELECT i.*, EXISTS (SELECT 1 FROM bank_dedup b WHERE b.source_file = i.source_file AND b.sheet_row = i.sheet_row) AS counted
  FROM bank_settlement_items i),
k AS (SELECT deposit_day, batch_no FROM s UNION SELECT deposit_day, batch_no FROM i),
m AS (
  SELECT k.*, coalesce((SELECT SUM(credit_amount) FROM s WHERE s.deposit_day = k.deposit_day AND s.batch_no = k.batch_no), 0) AS st,
         coalesce((SELECT SUM(settled_amount) FROM i WHERE i.deposit_day = k.deposit_day AND i.batch_no = k.batch_no), 0) AS ad,
         coalesce((SELECT SUM(settled_amount) FROM i WHERE i.deposit_day = k.deposit_day AND i.batch_no = k.batch_no AND i.counted), 0) AS re
  FROM k),
d AS (SELECT business_date, SUM(transaction_amount) AS amount FROM bank_daily GROUP BY business_date)
SELECT m.deposit_day, m.batch_no, CAST(st AS DECIMAL(28,2)) AS statement_amount, CAST(ad AS DECIMAL(28,2)) AS advised_amount,
       CAST(re AS DECIMAL(28,2)) AS reported_amount, CAST(st - ad AS DECIMAL(28,2)) AS diff_advised,
       CAST(st - re AS DECIMAL(28,2)) AS diff_reported, CAST(coalesce(d.amount, 0) AS DECIMAL(28,2)) AS day_bank_amount,
       CAST(SUM(st) OVER (PARTITION BY m.deposit_day) - coalesce(d.amount, 0) AS DECIMAL(28,2)) AS day_diff
FROM m LEFT JOIN d ON d.business_date = m.deposit_day
