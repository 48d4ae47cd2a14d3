-- with: bank_conformed
SELECT source_file, sheet_row, request_id, cdm_card_num, transaction_id, transaction_amount,
       transaction_date, fncl_posted_date, time_of_deposit, business_date
FROM bank_conformed
WHERE transaction_amount IS NOT NULL AND transaction_date IS NOT NULL
