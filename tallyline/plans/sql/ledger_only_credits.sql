-- with: credits_once
SELECT ledger_entry_id, unique_identification_no, retailer_wallet_id,
       timezone('UTC', transfer_date) AS transfer_date, amount_transferred
FROM credits_once c
WHERE comments = 'Wallet credit by BANK_A deposit card'
  AND NOT EXISTS (SELECT 1 FROM deposit_requests r WHERE r.log_id = c.unique_identification_no)
