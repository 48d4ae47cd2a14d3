-- with: req, led, topup_pairs_daily
WITH daily AS (
  SELECT q.day, q.partner, q.request_count, q.success_amount, q.failed_amount,
         coalesce(l.amount, 0) AS ledger_amount, coalesce(t.amount, 0) AS topup_amount,
         q.success_amount - coalesce(l.amount, 0) - coalesce(t.amount, 0) AS diff_credited
  FROM (SELECT log_day AS day, agg_id AS partner, count(*) AS request_count,
               coalesce(SUM(amount) FILTER (WHERE processing_status = 'S'), 0) AS success_amount,
               coalesce(SUM(amount) FILTER (WHERE processing_status = 'F'), 0) AS failed_amount
        FROM req WHERE agg_id IN ('BANK_A', 'BANK_B', 'BANK_C') GROUP BY log_day, agg_id) q
  LEFT JOIN (SELECT day, p.partner, SUM(amount_transferred) AS amount
             FROM led JOIN (VALUES ('BANK_A'), ('BANK_B'), ('BANK_C')) AS p(partner)
               ON led.comments = 'Wallet credit by ' || p.partner || ' deposit card'
             GROUP BY day, p.partner) l ON l.day = q.day AND l.partner = q.partner
  LEFT JOIN (SELECT day, reason AS partner, SUM(amount) AS amount FROM topup_pairs_daily
             GROUP BY day, reason) t ON t.day = q.day AND t.partner = q.partner)
SELECT CAST(date_trunc('month', day) AS DATE) AS month, partner, count(*) AS day_count,
       CAST(SUM(request_count) AS BIGINT) AS request_count,
       CAST(SUM(success_amount) AS DECIMAL(28,2)) AS success_amount,
       CAST(SUM(failed_amount) AS DECIMAL(28,2)) AS failed_amount,
       CAST(SUM(ledger_amount) AS DECIMAL(28,2)) AS ledger_amount,
       CAST(SUM(topup_amount) AS DECIMAL(28,2)) AS topup_amount,
       CAST(SUM(diff_credited) AS DECIMAL(28,2)) AS diff_credited
FROM daily GROUP BY 1, partner
