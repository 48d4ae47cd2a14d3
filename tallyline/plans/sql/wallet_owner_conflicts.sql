WITH pairs AS (SELECT DISTINCT retailer_id, ret_wallet_id FROM wallet_owners WHERE ret_wallet_id IS NOT NULL)
SELECT 'retailer' AS entity_type, p.retailer_id AS entity_id, count(*) AS linked_count,
       (SELECT count(*) FROM wallet_owners o WHERE o.retailer_id = p.retailer_id) AS row_count
FROM pairs p GROUP BY p.retailer_id HAVING count(*) >= 2
UNION ALL
SELECT 'wallet', p.ret_wallet_id, count(*),
       (SELECT count(*) FROM wallet_owners o WHERE o.ret_wallet_id = p.ret_wallet_id)
FROM pairs p GROUP BY p.ret_wallet_id HAVING count(*) >= 2
