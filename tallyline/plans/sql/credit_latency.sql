-- with: credit_latency
SELECT * FROM credit_latency
