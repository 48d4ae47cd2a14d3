-- with: bank_dedup
SELECT cdm_card_num, deposit_second, source_file, sheet_row, request_id, transaction_id,
       transaction_amount, transaction_date, fncl_posted_date, time_of_deposit
FROM bank_dedup
