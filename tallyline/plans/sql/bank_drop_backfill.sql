-- with: bank_conformed
WITH f AS (
  SELECT business_date AS day, source_file,
         count(*) FILTER (WHERE transaction_amount IS NOT NULL AND transaction_date IS NOT NULL) AS loaded,
         count(*) FILTER (WHERE transaction_amount IS NULL OR transaction_date IS NULL) AS aside,
         SUM(transaction_amount) FILTER (WHERE transaction_date IS NOT NULL) AS amount
  FROM bank_conformed WHERE business_date IS NOT NULL GROUP BY ALL),
c AS (SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM f),
d AS (SELECT day, 'mis/' || strftime(day + INTERVAL 1 DAY, '%Y/%m/%d') || '/CASH DEPOSIT MIS' AS folder FROM c)
SELECT d.day, d.folder || '/DEPOSIT_MIS_' || strftime(d.day, '%Y%m%d') || '*.xlsx' AS drop_path,
       count(f.source_file) AS file_count,
       count(*) FILTER (WHERE regexp_replace(f.source_file, '/[^/]*$', '') <> d.folder) AS misplaced_files,
       CAST(coalesce(SUM(loaded), 0) AS BIGINT) AS loaded_rows, CAST(coalesce(SUM(aside), 0) AS BIGINT) AS quarantined_rows,
       CAST(coalesce(SUM(amount), 0) AS DECIMAL(28,2)) AS loaded_amount
FROM d LEFT JOIN f ON f.day = d.day GROUP BY d.day, d.folder
