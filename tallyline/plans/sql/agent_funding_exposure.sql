-- with: credits_once, tops, bank_dedup, settled_at
WITH paid_out AS (
  SELECT unique_identification_no AS log_id, timezone('UTC', transfer_date) AS moved_at, amount_transferred AS amount
  FROM credits_once WHERE comments = 'Wallet credit by BANK_A deposit card'
  UNION ALL
  SELECT source_tid, ts, amount FROM tops
  WHERE source_tid IN (SELECT log_id FROM deposit_requests WHERE agg_id = 'BANK_A')),
refs AS (SELECT ref_no FROM deposit_requests WHERE ref_no IS NOT NULL AND log_id IN (SELECT log_id FROM paid_out)),
paid_in AS (
  SELECT s.paid_at AS moved_at, i.settled_amount AS amount
  FROM bank_settlement_items i JOIN settled_at s USING (deposit_day, batch_no)
  WHERE EXISTS (SELECT 1 FROM bank_dedup b WHERE b.source_file = i.source_file AND b.sheet_row = i.sheet_row
                AND b.transaction_id IN (SELECT ref_no FROM refs))),
moves AS (
  SELECT moved_at, SUM(o) AS o, SUM(i) AS i
  FROM (SELECT moved_at, amount AS o, 0 AS i FROM paid_out UNION ALL SELECT moved_at, 0, amount FROM paid_in)
  WHERE moved_at IS NOT NULL GROUP BY moved_at),
running AS (SELECT *, SUM(coalesce(o, 0) - coalesce(i, 0)) OVER (ORDER BY moved_at) AS exposure FROM moves),
days AS (SELECT CAST(unnest(generate_series(min(moved_at)::DATE, max(moved_at)::DATE, INTERVAL 1 DAY)) AS DATE) AS day FROM moves),
closing AS (
  SELECT day, (SELECT SUM(coalesce(o, 0) - coalesce(i, 0)) FROM moves WHERE moved_at < day + INTERVAL 1 DAY) AS closing FROM days),
daily AS (SELECT moved_at::DATE AS day, SUM(o) AS o, SUM(i) AS i, MAX(exposure) AS peak FROM running GROUP BY ALL)
SELECT c.day, CAST(coalesce(o, 0) AS DECIMAL(28,2)) AS paid_out, CAST(coalesce(i, 0) AS DECIMAL(28,2)) AS paid_in,
       CAST(closing AS DECIMAL(28,2)) AS closing_exposure,
       CAST(greatest(peak, coalesce(lag(closing) OVER (ORDER BY c.day), 0)) AS DECIMAL(28,2)) AS peak_exposure
FROM closing c LEFT JOIN daily USING (day)
