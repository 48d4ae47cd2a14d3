-- with: bank_staged, bank_dedup
WITH members AS (
  SELECT DISTINCT coalesce(cdm_card_num, '') AS card, date_trunc('second', transaction_date) AS second, source_file, sheet_row
  FROM bank_staged),
paid AS (
  SELECT card, second, SUM(settled_amount) AS amount
  FROM members JOIN bank_settlement_items USING (source_file, sheet_row) GROUP BY card, second),
ids AS (
  SELECT coalesce(cdm_card_num, '') AS card, date_trunc('second', transaction_date) AS second,
         COUNT(DISTINCT transaction_id) AS n
  FROM bank_staged GROUP BY ALL)
SELECT d.cdm_card_num, d.deposit_second, d.transaction_id, ids.n AS transaction_id_count, d.transaction_amount AS due_amount,
       CAST(coalesce(paid.amount, 0) AS DECIMAL(28,2)) AS settled_amount,
       CAST(coalesce(paid.amount, 0) - d.transaction_amount AS DECIMAL(28,2)) AS difference
FROM bank_dedup d
JOIN ids ON ids.card = coalesce(d.cdm_card_num, '') AND ids.second = d.deposit_second
LEFT JOIN paid ON paid.card = ids.card AND paid.second = ids.second
WHERE coalesce(paid.amount, 0) <> d.transaction_amount
