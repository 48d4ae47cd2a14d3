-- with: tracker_all
SELECT * FROM tracker_all
