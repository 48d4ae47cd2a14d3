-- with: req, led, topup_pairs_daily
WITH q AS (
  SELECT log_day AS day, agg_id AS partner, count(*) AS request_count,
         coalesce(SUM(amount) FILTER (WHERE processing_status = 'S'), 0) AS success_amount,
         coalesce(SUM(amount) FILTER (WHERE processing_status = 'F'), 0) AS failed_amount
  FROM req WHERE agg_id IN ('BANK_A', 'BANK_B', 'BANK_C') GROUP BY log_day, agg_id),
l AS (
  SELECT day, p.partner, SUM(amount_transferred) AS amount
  FROM led JOIN (VALUES ('BANK_A'), ('BANK_B'), ('BANK_C')) AS p(partner)
    ON led.comments = 'Wallet credit by ' || p.partner || ' deposit card'
  GROUP BY day, p.partner),
t AS (SELECT day, reason AS partner, SUM(amount) AS amount FROM topup_pairs_daily GROUP BY day, reason)
SELECT q.day, q.partner, q.request_count,
       CAST(q.success_amount AS DECIMAL(28,2)) AS success_amount,
       CAST(q.failed_amount AS DECIMAL(28,2)) AS failed_amount,
       CAST(coalesce(l.amount, 0) AS DECIMAL(28,2)) AS ledger_amount,
       CAST(coalesce(t.amount, 0) AS DECIMAL(28,2)) AS topup_amount,
       CAST(q.success_amount - coalesce(l.amount, 0) - coalesce(t.amount, 0) AS DECIMAL(28,2)) AS diff_credited
FROM q LEFT JOIN l ON l.day = q.day AND l.partner = q.partner
LEFT JOIN t ON t.day = q.day AND t.partner = q.partner
