-- with: credits_once, bank_dedup
WITH q AS (SELECT log_id, coalesce(max(amount), 0) AS request_amount FROM deposit_requests
           WHERE agg_id = 'BANK_A' AND processing_status = 'S' GROUP BY log_id),
p AS (SELECT unique_identification_no AS id, SUM(amount_transferred) AS s FROM credits_once
      WHERE comments = 'Wallet credit by BANK_A deposit card' GROUP BY 1),
t AS (SELECT source_tid AS id, SUM(amount) AS s FROM limit_topups GROUP BY 1),
refs AS (SELECT DISTINCT log_id, ref_no FROM deposit_requests WHERE ref_no IS NOT NULL),
b AS (SELECT refs.log_id, SUM(d.transaction_amount) AS s FROM refs JOIN bank_dedup d ON d.transaction_id = refs.ref_no
      GROUP BY refs.log_id),
o AS (SELECT q.log_id, CAST(q.request_amount AS DECIMAL(28,2)) AS request_amount,
             CAST(coalesce(p.s, 0) + coalesce(t.s, 0) AS DECIMAL(28,2)) AS credited_amount,
             CAST(coalesce(b.s, 0) AS DECIMAL(28,2)) AS bank_amount
      FROM q LEFT JOIN p ON p.id = q.log_id LEFT JOIN t ON t.id = q.log_id LEFT JOIN b ON b.log_id = q.log_id)
SELECT * FROM o WHERE credited_amount <> request_amount OR bank_amount <> request_amount
