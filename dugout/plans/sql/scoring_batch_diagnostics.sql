-- Per model input, over the scoring batch (the stored feature rows of the daily run's
-- day): whether some row has a value, its nulls before filling, the value that fills
-- them (the training median of a numeric input, 0.0 without one or for an indicator)
-- and whether alignment has to add the column.
WITH batch AS ({{ upcoming_feature_rows }}),
medians AS ({{ training_medians }}),
long AS (
    SELECT unnest(v, recursive := true) FROM (
    SELECT [
        {'feature': 'home_sp_sierra_std', 'kind': 'numeric', 'value': CAST(home_sp_sierra_std AS DOUBLE)},
        {'feature': 'home_sp_fip_30d', 'kind': 'numeric', 'value': CAST(home_sp_fip_30d AS DOUBLE)},
        {'feature': 'home_sp_k_minus_bb_14d', 'kind': 'numeric', 'value': CAST(home_sp_k_minus_bb_14d AS DOUBLE)},
        {'feature': 'home_sp_rest_days', 'kind': 'numeric', 'value': CAST(home_sp_rest_days AS DOUBLE)},
        {'feature': 'home_sp_last_pitch_count', 'kind': 'numeric', 'value': CAST(home_sp_last_pitch_count AS DOUBLE)},
        {'feature': 'away_sp_sierra_std', 'kind': 'numeric', 'value': CAST(away_sp_sierra_std AS DOUBLE)},
        {'feature': 'away_sp_fip_30d', 'kind': 'numeric', 'value': CAST(away_sp_fip_30d AS DOUBLE)},
        {'feature': 'away_sp_k_minus_bb_14d', 'kind': 'numeric', 'value': CAST(away_sp_k_minus_bb_14d AS DOUBLE)},
        {'feature': 'away_sp_rest_days', 'kind': 'numeric', 'value': CAST(away_sp_rest_days AS DOUBLE)},
        {'feature': 'away_sp_last_pitch_count', 'kind': 'numeric', 'value': CAST(away_sp_last_pitch_count AS DOUBLE)},
        {'feature': 'home_team_wrc_plus_14d_split', 'kind': 'numeric', 'value': CAST(home_team_wrc_plus_14d_split AS DOUBLE)},
        {'feature': 'home_team_woba_std_split', 'kind': 'numeric', 'value': CAST(home_team_woba_std_split AS DOUBLE)},
        {'feature': 'home_team_k_pct_14d', 'kind': 'numeric', 'value': CAST(home_team_k_pct_14d AS DOUBLE)},
        {'feature': 'home_team_iso_14d', 'kind': 'numeric', 'value': CAST(home_team_iso_14d AS DOUBLE)},
        {'feature': 'away_team_wrc_plus_14d_split', 'kind': 'numeric', 'value': CAST(away_team_wrc_plus_14d_split AS DOUBLE)},
        {'feature': 'away_team_woba_std_split', 'kind': 'numeric', 'value': CAST(away_team_woba_std_split AS DOUBLE)},
        {'feature': 'away_team_k_pct_14d', 'kind': 'numeric', 'value': CAST(away_team_k_pct_14d AS DOUBLE)},
        {'feature': 'away_team_iso_14d', 'kind': 'numeric', 'value': CAST(away_team_iso_14d AS DOUBLE)},
        {'feature': 'home_bullpen_pitch_count_3d', 'kind': 'numeric', 'value': CAST(home_bullpen_pitch_count_3d AS DOUBLE)},
        {'feature': 'home_bullpen_xfip_14d', 'kind': 'numeric', 'value': CAST(home_bullpen_xfip_14d AS DOUBLE)},
        {'feature': 'home_closer_unavailable', 'kind': 'numeric', 'value': CAST(home_closer_unavailable AS DOUBLE)},
        {'feature': 'away_bullpen_pitch_count_3d', 'kind': 'numeric', 'value': CAST(away_bullpen_pitch_count_3d AS DOUBLE)},
        {'feature': 'away_bullpen_xfip_14d', 'kind': 'numeric', 'value': CAST(away_bullpen_xfip_14d AS DOUBLE)},
        {'feature': 'away_closer_unavailable', 'kind': 'numeric', 'value': CAST(away_closer_unavailable AS DOUBLE)},
        {'feature': 'park_factor_runs', 'kind': 'numeric', 'value': CAST(park_factor_runs AS DOUBLE)},
        {'feature': 'park_factor_hr', 'kind': 'numeric', 'value': CAST(park_factor_hr AS DOUBLE)},
        {'feature': 'weather_temp_f', 'kind': 'numeric', 'value': CAST(weather_temp_f AS DOUBLE)},
        {'feature': 'weather_wind_mph', 'kind': 'numeric', 'value': CAST(weather_wind_mph AS DOUBLE)},
        {'feature': 'home_travel_fatigue', 'kind': 'numeric', 'value': CAST(home_travel_fatigue AS DOUBLE)},
        {'feature': 'away_travel_fatigue', 'kind': 'numeric', 'value': CAST(away_travel_fatigue AS DOUBLE)},
        {'feature': 'home_sp_handedness_L', 'kind': 'indicator', 'value': CAST(home_sp_handedness = 'L' AS DOUBLE)},
        {'feature': 'home_sp_handedness_R', 'kind': 'indicator', 'value': CAST(home_sp_handedness = 'R' AS DOUBLE)},
        {'feature': 'away_sp_handedness_L', 'kind': 'indicator', 'value': CAST(away_sp_handedness = 'L' AS DOUBLE)},
        {'feature': 'away_sp_handedness_R', 'kind': 'indicator', 'value': CAST(away_sp_handedness = 'R' AS DOUBLE)},
        {'feature': 'weather_wind_dir_In', 'kind': 'indicator', 'value': CAST(weather_wind_dir = 'In' AS DOUBLE)},
        {'feature': 'weather_wind_dir_Out', 'kind': 'indicator', 'value': CAST(weather_wind_dir = 'Out' AS DOUBLE)},
        {'feature': 'weather_wind_dir_Cross L-R', 'kind': 'indicator', 'value': CAST(weather_wind_dir = 'Cross L-R' AS DOUBLE)},
        {'feature': 'weather_wind_dir_Cross R-L', 'kind': 'indicator', 'value': CAST(weather_wind_dir = 'Cross R-L' AS DOUBLE)},
        {'feature': 'weather_wind_dir_None', 'kind': 'indicator', 'value': CAST(weather_wind_dir = 'None' AS DOUBLE)}] AS v
    FROM batch)),
inputs AS (SELECT * FROM (VALUES
    ('home_sp_sierra_std', 0),
    ('home_sp_fip_30d', 1),
    ('home_sp_k_minus_bb_14d', 2),
    ('home_sp_rest_days', 3),
    ('home_sp_last_pitch_count', 4),
    ('away_sp_sierra_std', 5),
    ('away_sp_fip_30d', 6),
    ('away_sp_k_minus_bb_14d', 7),
    ('away_sp_rest_days', 8),
    ('away_sp_last_pitch_count', 9),
    ('home_team_wrc_plus_14d_split', 10),
    ('home_team_woba_std_split', 11),
    ('home_team_k_pct_14d', 12),
    ('home_team_iso_14d', 13),
    ('away_team_wrc_plus_14d_split', 14),
    ('away_team_woba_std_split', 15),
    ('away_team_k_pct_14d', 16),
    ('away_team_iso_14d', 17),
    ('home_bullpen_pitch_count_3d', 18),
    ('home_bullpen_xfip_14d', 19),
    ('home_closer_unavailable', 20),
    ('away_bullpen_pitch_count_3d', 21),
    ('away_bullpen_xfip_14d', 22),
    ('away_closer_unavailable', 23),
    ('park_factor_runs', 24),
    ('park_factor_hr', 25),
    ('weather_temp_f', 26),
    ('weather_wind_mph', 27),
    ('home_travel_fatigue', 28),
    ('away_travel_fatigue', 29),
    ('home_sp_handedness_L', 30),
    ('home_sp_handedness_R', 31),
    ('away_sp_handedness_L', 32),
    ('away_sp_handedness_R', 33),
    ('weather_wind_dir_In', 34),
    ('weather_wind_dir_Out', 35),
    ('weather_wind_dir_Cross L-R', 36),
    ('weather_wind_dir_Cross R-L', 37),
    ('weather_wind_dir_None', 38)) AS t(feature, n)),
stats AS (
    SELECT feature, any_value(kind) AS kind, count(value) AS "values",
           count(*) - count(value) AS nulls
    FROM long GROUP BY feature)
SELECT i.feature,
       CASE WHEN i.n < 30 THEN 'numeric' ELSE 'indicator' END AS kind,
       COALESCE(s."values", 0) > 0 AS present,
       CAST(COALESCE(s.nulls, 0) AS BIGINT) AS null_count,
       CASE WHEN i.n < 30 THEN COALESCE(m.median, 0.0) ELSE 0.0 END AS fill_value,
       NOT (COALESCE(s."values", 0) > 0) AS added
FROM inputs i LEFT JOIN stats s USING (feature) LEFT JOIN medians m USING (feature)
