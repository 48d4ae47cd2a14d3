-- with: tracker_all
SELECT * FROM tracker_all WHERE day = DATE '2024-01-22'
