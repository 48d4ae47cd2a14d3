SELECT CAST(regexp_extract(narration, '([0-9-]{10}) BATCH', 1) AS DATE) AS deposit_day,
       CAST(regexp_extract(narration, 'BATCH ([0-9]+)$', 1) AS BIGINT) AS batch_no, MIN(timezone('UTC', posted_at)) AS paid_at
FROM bank_statement_lines
WHERE regexp_full_match(narration, 'CASH DEPOSIT SETTLEMENT [0-9]{4}-[0-9]{2}-[0-9]{2} BATCH [0-9]+')
GROUP BY ALL
