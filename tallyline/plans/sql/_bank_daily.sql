-- with: bank_staged
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY business_date, cdm_card_num, date_trunc('second', transaction_date)
                               ORDER BY transaction_date ASC NULLS LAST, transaction_id ASC NULLS LAST,
                                        transaction_amount ASC NULLS LAST, request_id ASC NULLS LAST,
                                        source_file ASC NULLS LAST, sheet_row ASC NULLS LAST) AS rn
  FROM bank_staged WHERE CAST(transaction_date AS DATE) = business_date) WHERE rn = 1
