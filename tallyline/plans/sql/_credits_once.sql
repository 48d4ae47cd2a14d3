SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY ledger_entry_id) AS rn FROM wallet_ledger) WHERE rn = 1
