-- with: bank_dedup
SELECT source_file, sheet_row, cdm_card_num, transaction_id, transaction_amount, transaction_date
FROM bank_dedup d
WHERE transaction_id IS NULL
   OR NOT EXISTS (SELECT 1 FROM deposit_requests r WHERE r.ref_no = d.transaction_id)
