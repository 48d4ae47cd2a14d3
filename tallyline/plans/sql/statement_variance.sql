-- with: req
WITH q AS (
  SELECT log_day AS day,
         coalesce(SUM(amount) FILTER (WHERE processing_status IN ('S', 'F')), 0) AS net_request_amount
  FROM req WHERE agg_id = 'BANK_A' AND log_day BETWEEN DATE '2024-01-01' AND DATE '2024-01-31'
  GROUP BY log_day),
s AS (
  SELECT CAST(value_date - INTERVAL 1 DAY AS DATE) AS day, SUM(credit_amount) AS amount
  FROM bank_statement_lines WHERE starts_with(narration, 'CASH DEPOSIT SETTLEMENT')
  GROUP BY 1)
SELECT q.day, CAST(q.net_request_amount AS DECIMAL(28,2)) AS net_request_amount,
       CAST(coalesce(s.amount, 0) AS DECIMAL(28,2)) AS statement_credit_amount,
       CAST(q.net_request_amount - coalesce(s.amount, 0) AS DECIMAL(28,2)) AS diff_statement
FROM q LEFT JOIN s ON s.day = q.day
