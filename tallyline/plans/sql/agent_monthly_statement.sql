-- with: credits_once
WITH pairs AS (SELECT DISTINCT retailer_id, ret_wallet_id FROM wallet_owners WHERE ret_wallet_id IS NOT NULL)
SELECT p.retailer_id, CAST(date_trunc('month', timezone('UTC', c.transfer_date)) AS DATE) AS month,
       CAST(coalesce(SUM(amount_transferred) FILTER (WHERE comments = 'Wallet credit by BANK_A deposit card'), 0) AS DECIMAL(28,2)) AS credit_amount,
       CAST(coalesce(SUM(amount_transferred) FILTER (WHERE comments = 'BANK_A deposit card charge'), 0) AS DECIMAL(28,2)) AS charge_amount,
       CAST(coalesce(SUM(amount_transferred) FILTER (WHERE comments = 'BANK_A deposit card charge-reversed'), 0) AS DECIMAL(28,2)) AS reversal_amount,
       CAST(coalesce(SUM(amount_transferred) FILTER (WHERE comments = 'Wallet credit by BANK_A deposit card'), 0)
            - coalesce(SUM(amount_transferred) FILTER (WHERE comments = 'BANK_A deposit card charge'), 0)
            + coalesce(SUM(amount_transferred) FILTER (WHERE comments = 'BANK_A deposit card charge-reversed'), 0) AS DECIMAL(28,2)) AS net_amount,
       count(*) AS posting_count
FROM credits_once c JOIN pairs p ON c.retailer_wallet_id = p.ret_wallet_id
WHERE c.comments IN ('Wallet credit by BANK_A deposit card', 'BANK_A deposit card charge', 'BANK_A deposit card charge-reversed')
GROUP BY 1, 2
