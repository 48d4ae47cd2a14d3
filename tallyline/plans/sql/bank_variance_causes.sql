-- with: req, bank_staged, bank_daily, tracker_all
WITH e AS (
  SELECT ref_no AS r, log_day AS day, amount AS n, 0 AS b FROM req WHERE agg_id = 'BANK_A' AND processing_status IN ('S', 'F')
  UNION ALL SELECT transaction_id, business_date, 0, transaction_amount FROM bank_daily),
d AS (SELECT r, day, SUM(coalesce(n, 0)) - SUM(coalesce(b, 0)) AS diff, SUM(coalesce(b, 0)) AS b FROM e GROUP BY r, day),
t AS (SELECT r, SUM(diff) AS net, bool_or(b <> 0) AS counted FROM d GROUP BY r)
SELECT d.day, CASE WHEN d.r IS NULL THEN 'no_reference'
                   WHEN d.r NOT IN (SELECT ref_no FROM req WHERE agg_id = 'BANK_A' AND processing_status IN ('S', 'F')
                                    AND ref_no IS NOT NULL) THEN 'no_request'
                   WHEN t.net = 0 THEN 'timing'
                   WHEN d.r NOT IN (SELECT transaction_id FROM bank_staged WHERE transaction_id IS NOT NULL) THEN 'unreported'
                   WHEN NOT t.counted THEN 'uncounted' ELSE 'amount' END AS cause,
       count(*) AS item_count, CAST(SUM(d.diff) AS DECIMAL(28,2)) AS amount
FROM d JOIN t ON t.r IS NOT DISTINCT FROM d.r
WHERE d.diff <> 0 AND d.day IN (SELECT day FROM tracker_all)
GROUP BY 1, 2
