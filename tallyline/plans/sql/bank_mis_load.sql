-- with: bank_staged
SELECT source_file, sheet_row, request_id, cdm_card_num, transaction_id, transaction_amount,
       transaction_date, fncl_posted_date, time_of_deposit
FROM bank_staged WHERE business_date = DATE '2024-01-22'
