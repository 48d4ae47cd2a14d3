SELECT ledger_entry_id, count(*) AS copies, max(comments) AS comments,
       CAST(max(amount_transferred) * (count(*) - 1) AS DECIMAL(28,2)) AS excess_amount
FROM wallet_ledger GROUP BY ledger_entry_id HAVING count(*) > 1
