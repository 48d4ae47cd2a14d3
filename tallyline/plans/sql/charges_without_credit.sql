-- with: credits_once
SELECT ledger_entry_id, unique_identification_no, retailer_wallet_id,
       timezone('UTC', transfer_date) AS transfer_date, amount_transferred,
       EXISTS (SELECT 1 FROM wallet_ledger r WHERE r.unique_identification_no = c.unique_identification_no
               AND r.comments = 'BANK_A deposit card charge-reversed') AS reversed
FROM credits_once c
WHERE comments = 'BANK_A deposit card charge'
  AND NOT EXISTS (SELECT 1 FROM wallet_ledger x WHERE x.unique_identification_no = c.unique_identification_no
                  AND x.comments = 'Wallet credit by BANK_A deposit card')
