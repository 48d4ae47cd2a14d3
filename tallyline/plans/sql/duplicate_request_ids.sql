-- with: req
SELECT log_id, count(*) AS row_count,
       (SELECT count(*) FROM (SELECT DISTINCT log_id, ref_no, txn_date, log_date_time, amount, client_id, card_no,
                                     agg_id, processing_status, processing_desc, trans_type
                              FROM deposit_requests d WHERE d.log_id = g.log_id)) AS distinct_rows,
       count(DISTINCT processing_status) AS status_count,
       timezone('UTC', min(log_date_time)) AS first_logged_at, timezone('UTC', max(log_date_time)) AS last_logged_at
FROM deposit_requests g GROUP BY log_id HAVING count(*) > 1
