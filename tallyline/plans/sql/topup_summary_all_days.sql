-- with: topup_pairs_daily
SELECT day, status AS topup_status, reason AS topup_reason,
       CAST(SUM(amount) AS DECIMAL(28,2)) AS amount, count(*) AS pair_count
FROM topup_pairs_daily GROUP BY day, status, reason
