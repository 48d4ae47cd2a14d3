SELECT agg_id, upper(trim(agg_id)) AS normalized, count(*) AS row_count,
       CAST(SUM(amount) AS DECIMAL(28,2)) AS amount
FROM deposit_requests
WHERE agg_id IS NOT NULL AND agg_id NOT IN ('BANK_A', 'BANK_B', 'BANK_C')
  AND upper(trim(agg_id)) IN ('BANK_A', 'BANK_B', 'BANK_C')
GROUP BY agg_id
