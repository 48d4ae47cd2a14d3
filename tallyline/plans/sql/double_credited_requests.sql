-- with: credits_once
WITH p AS (SELECT unique_identification_no AS id, count(*) AS n, SUM(amount_transferred) AS s FROM credits_once
           WHERE comments IN ('Wallet credit by BANK_A deposit card', 'Wallet credit by BANK_B deposit card',
                              'Wallet credit by BANK_C deposit card')
           GROUP BY 1),
t AS (SELECT source_tid AS id, count(*) AS n, SUM(amount) AS s FROM limit_topups GROUP BY 1),
ids AS (SELECT DISTINCT log_id FROM deposit_requests)
SELECT ids.log_id, coalesce(p.n, 0) AS ledger_postings, coalesce(t.n, 0) AS topup_rows,
       CAST(coalesce(p.s, 0) + coalesce(t.s, 0) AS DECIMAL(28,2)) AS credited_amount
FROM ids LEFT JOIN p ON p.id = ids.log_id LEFT JOIN t ON t.id = ids.log_id
WHERE coalesce(p.n, 0) + coalesce(t.n, 0) >= 2
