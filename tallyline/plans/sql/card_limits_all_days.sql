-- with: req
WITH d AS (SELECT * FROM req WHERE agg_id = 'BANK_A'),
ext AS (SELECT log_day, min(amount) AS lo, max(amount) AS hi FROM d GROUP BY log_day),
mn AS (SELECT d.log_day, min(d.log_id) AS id FROM d JOIN ext ON d.log_day = ext.log_day AND d.amount = ext.lo
       WHERE d.processing_status = 'S' GROUP BY d.log_day),
mx AS (SELECT d.log_day, min(d.log_id) AS id FROM d JOIN ext ON d.log_day = ext.log_day AND d.amount = ext.hi
       WHERE d.processing_status = 'S' GROUP BY d.log_day),
cards AS (SELECT log_day, card_no, count(*) AS n, sum(amount) AS s FROM d GROUP BY log_day, card_no),
pk AS (SELECT log_day, max(n) AS max_card_count, max(s) AS max_card_amount FROM cards GROUP BY log_day)
SELECT ext.log_day AS day, 'CDM' AS service, 'BANK_A card' AS partner_label, mn.id AS min_log_id,
       CAST(ext.lo AS DECIMAL(18,2)) AS min_amount, mx.id AS max_log_id,
       CAST(ext.hi AS DECIMAL(18,2)) AS max_amount, pk.max_card_count,
       CAST(pk.max_card_amount AS DECIMAL(28,2)) AS max_card_amount
FROM ext JOIN mn ON mn.log_day = ext.log_day JOIN mx ON mx.log_day = ext.log_day
JOIN pk ON pk.log_day = ext.log_day
