-- with: tracker_all
SELECT * FROM tracker_all WHERE day BETWEEN DATE '2024-01-01' AND DATE '2024-01-31'
