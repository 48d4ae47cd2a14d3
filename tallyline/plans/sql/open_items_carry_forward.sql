WITH items AS (
  SELECT log_id, min(log_date_time) AS opened_at, coalesce(max(amount), 0) AS amount
  FROM deposit_requests WHERE agg_id = 'BANK_A' AND processing_status = 'S' GROUP BY log_id),
cred AS (
  SELECT id, min(t_at) AS credited_at FROM (
    SELECT unique_identification_no AS id, transfer_date AS t_at FROM wallet_ledger
    WHERE comments = 'Wallet credit by BANK_A deposit card'
    UNION ALL SELECT source_tid, txn_date_time FROM limit_topups) GROUP BY id),
days AS (SELECT CAST(d AS DATE) AS day FROM range(DATE '2024-01-01', DATE '2024-02-01', INTERVAL 1 DAY) t(d))
SELECT days.day,
       count(i.log_id) FILTER (WHERE timezone('UTC', i.opened_at) < days.day + INTERVAL 1 DAY
                                AND (c.credited_at IS NULL OR timezone('UTC', c.credited_at) >= days.day + INTERVAL 1 DAY)) AS open_count,
       CAST(coalesce(SUM(i.amount) FILTER (WHERE timezone('UTC', i.opened_at) < days.day + INTERVAL 1 DAY
                                AND (c.credited_at IS NULL OR timezone('UTC', c.credited_at) >= days.day + INTERVAL 1 DAY)), 0) AS DECIMAL(28,2)) AS open_amount,
       count(i.log_id) FILTER (WHERE CAST(timezone('UTC', i.opened_at) AS DATE) = days.day) AS opened_count
FROM days CROSS JOIN items i LEFT JOIN cred c ON c.id = i.log_id
GROUP BY days.day
