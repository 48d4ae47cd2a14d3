SELECT CAST(row_number() OVER (ORDER BY SUM(amount) DESC, client_id ASC) AS INTEGER) AS rank,
       client_id, CAST(SUM(amount) AS DECIMAL(28,2)) AS amount, count(*) AS request_count
FROM deposit_requests WHERE agg_id = 'BANK_A' AND processing_status = 'S'
GROUP BY client_id HAVING SUM(amount) IS NOT NULL
ORDER BY rank LIMIT 20
