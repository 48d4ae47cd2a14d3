-- with: req, led, topup_pairs_daily, tracker_all
WITH e AS (
  SELECT log_id AS id, log_day AS day, amount AS s, 0 AS c FROM req WHERE agg_id = 'BANK_A' AND processing_status = 'S'
  UNION ALL SELECT unique_identification_no, day, 0, amount_transferred FROM led
            WHERE comments = 'Wallet credit by BANK_A deposit card'
  UNION ALL SELECT log_id, day, 0, amount FROM topup_pairs_daily),
d AS (SELECT id, day, SUM(coalesce(s, 0)) - SUM(coalesce(c, 0)) AS diff, SUM(coalesce(c, 0)) AS c FROM e GROUP BY id, day),
n AS (SELECT id, SUM(diff) AS net, bool_or(c <> 0) AS credited FROM d GROUP BY id),
r AS (SELECT log_id AS id, bool_or(coalesce(agg_id = 'BANK_A', false)) AS own,
             bool_or(coalesce(agg_id = 'BANK_A' AND processing_status = 'S', false)) AS ok FROM deposit_requests GROUP BY log_id)
SELECT d.day, CASE WHEN r.id IS NULL THEN 'unlogged' WHEN NOT r.own THEN 'other_partner' WHEN NOT r.ok THEN 'unsuccessful'
                   WHEN n.net = 0 THEN 'timing' WHEN NOT n.credited THEN 'uncredited' ELSE 'amount' END AS cause,
       count(*) AS item_count, CAST(SUM(d.diff) AS DECIMAL(28,2)) AS amount
FROM d JOIN n ON n.id = d.id LEFT JOIN r ON r.id = d.id
WHERE d.diff <> 0 AND d.day IN (SELECT day FROM tracker_all)
GROUP BY 1, 2
