-- Stored feature rows of a daily run on 2025-08-01: that day and the day before.
SELECT f.* FROM ({{ stored_feature_rows }}) f
WHERE CAST(f.game_date AS DATE) IN (DATE '2025-07-31', DATE '2025-08-01')
