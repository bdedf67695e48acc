-- Stored feature rows with a label: the training rows.
SELECT * FROM ({{ stored_feature_rows }}) WHERE target_home_win IS NOT NULL
