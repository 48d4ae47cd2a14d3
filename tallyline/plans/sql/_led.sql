SELECT *, timezone('UTC', transfer_date) AS ts, CAST(timezone('UTC', transfer_date) AS DATE) AS day
FROM wallet_ledger
