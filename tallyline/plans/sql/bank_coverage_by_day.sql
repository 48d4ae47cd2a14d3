-- with: req, bank_dedup, bank_daily
WITH done AS (SELECT * FROM req WHERE agg_id = 'BANK_A' AND processing_status IN ('S', 'F')),
refs AS (SELECT DISTINCT log_day AS day, ref_no FROM done WHERE ref_no IS NOT NULL),
ids AS (SELECT DISTINCT transaction_id FROM bank_dedup WHERE transaction_id IS NOT NULL),
m AS (SELECT day, count(*) AS request_refs, count(ids.transaction_id) AS matched_refs
      FROM refs LEFT JOIN ids ON ids.transaction_id = refs.ref_no GROUP BY day),
b AS (SELECT business_date AS day, count(*) AS bank_rows,
             count(*) FILTER (WHERE transaction_id IS NULL OR NOT EXISTS
                              (SELECT 1 FROM deposit_requests r WHERE r.ref_no = bank_daily.transaction_id)) AS unmatched_bank_rows
      FROM bank_daily GROUP BY business_date)
SELECT d.day, coalesce(m.request_refs, 0) AS request_refs, coalesce(m.matched_refs, 0) AS matched_refs,
       coalesce(b.bank_rows, 0) AS bank_rows, coalesce(b.unmatched_bank_rows, 0) AS unmatched_bank_rows
FROM (SELECT DISTINCT log_day AS day FROM done) d LEFT JOIN m ON m.day = d.day LEFT JOIN b ON b.day = d.day
