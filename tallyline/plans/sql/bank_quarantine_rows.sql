-- with: bank_conformed
SELECT c.source_file, c.sheet_row, c.business_date,
       c.transaction_amount IS NULL AS bad_amount, c.transaction_date IS NULL AS bad_date,
       r.transaction_amount, r.transaction_date
FROM bank_conformed c JOIN bank_mis_rows r ON r.source_file = c.source_file AND r.sheet_row = c.sheet_row
WHERE c.transaction_amount IS NULL OR c.transaction_date IS NULL
