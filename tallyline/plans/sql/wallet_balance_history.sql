-- with: credits_once
WITH p AS (
  SELECT *, timezone('UTC', transfer_date) AS ts, CAST(timezone('UTC', transfer_date) AS DATE) AS day,
         CASE trans_type WHEN 'CR' THEN amount_transferred WHEN 'DR' THEN -amount_transferred ELSE 0 END AS change
  FROM credits_once WHERE retailer_wallet_id IS NOT NULL),
b AS (SELECT *, SUM(change) OVER (PARTITION BY retailer_wallet_id ORDER BY ts, ledger_entry_id) AS balance FROM p)
SELECT retailer_wallet_id, day, count(*) AS posting_count, CAST(SUM(change) AS DECIMAL(28,2)) AS net_amount,
       CAST(last(balance ORDER BY ts, ledger_entry_id) AS DECIMAL(28,2)) AS closing_balance,
       CAST(min(balance) AS DECIMAL(28,2)) AS lowest_balance
FROM b GROUP BY retailer_wallet_id, day
