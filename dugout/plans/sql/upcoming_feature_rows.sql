-- Stored feature rows of 2025-08-01.
SELECT f.* FROM ({{ stored_feature_rows }}) f
WHERE CAST(f.game_date AS DATE) = DATE '2025-08-01'
