-- with: bank_staged, bank_dedup
WITH g AS (SELECT cdm_card_num, date_trunc('second', transaction_date) AS deposit_second, count(*) AS row_count,
                  count(DISTINCT transaction_id) AS transaction_id_count,
                  CAST(SUM(transaction_amount) AS DECIMAL(28,2)) AS total_amount
           FROM bank_staged GROUP BY 1, 2 HAVING count(DISTINCT transaction_id) >= 2)
SELECT g.*, d.transaction_amount AS kept_amount
FROM g JOIN bank_dedup d ON d.cdm_card_num IS NOT DISTINCT FROM g.cdm_card_num AND d.deposit_second = g.deposit_second
