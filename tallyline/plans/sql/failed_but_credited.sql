-- with: credits_once
WITH f AS (SELECT log_id, max(agg_id) AS agg_id FROM deposit_requests GROUP BY log_id
           HAVING bool_or(coalesce(processing_status = 'F', false)) AND NOT bool_or(coalesce(processing_status = 'S', false))),
p AS (SELECT unique_identification_no AS id, SUM(amount_transferred) AS s FROM credits_once
      WHERE comments IN ('Wallet credit by BANK_A deposit card', 'Wallet credit by BANK_B deposit card',
                         'Wallet credit by BANK_C deposit card')
      GROUP BY 1),
t AS (SELECT source_tid AS id, SUM(amount) AS s FROM limit_topups GROUP BY 1)
SELECT f.log_id, f.agg_id, CAST(coalesce(p.s, 0) + coalesce(t.s, 0) AS DECIMAL(28,2)) AS credited_amount
FROM f LEFT JOIN p ON p.id = f.log_id LEFT JOIN t ON t.id = f.log_id
WHERE p.id IS NOT NULL OR t.id IS NOT NULL
