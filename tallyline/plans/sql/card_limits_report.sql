-- with: req
WITH d AS (SELECT * FROM req WHERE agg_id = 'BANK_A' AND log_day = DATE '2024-01-22'),
lo AS (SELECT min(amount) AS v FROM d), hi AS (SELECT max(amount) AS v FROM d),
mn AS (SELECT min(log_id) AS id, any_value(amount) AS amount FROM d, lo
       WHERE d.processing_status = 'S' AND d.amount = lo.v HAVING count(*) > 0),
mx AS (SELECT min(log_id) AS id, any_value(amount) AS amount FROM d, hi
       WHERE d.processing_status = 'S' AND d.amount = hi.v HAVING count(*) > 0),
cards AS (SELECT card_no, count(*) AS n, sum(amount) AS s FROM d GROUP BY card_no),
pk AS (SELECT max(n) AS max_card_count, max(s) AS max_card_amount FROM cards)
SELECT 'CDM' AS service, 'BANK_A card' AS partner_label, mn.id AS min_log_id,
       CAST(mn.amount AS DECIMAL(18,2)) AS min_amount, mx.id AS max_log_id,
       CAST(mx.amount AS DECIMAL(18,2)) AS max_amount, pk.max_card_count,
       CAST(pk.max_card_amount AS DECIMAL(28,2)) AS max_card_amount
FROM mn, mx, pk
