-- Null count and share of each numeric training feature; shares above 10% flagged.
WITH training AS ({{ training_rows }}),
long AS (
    SELECT unnest(v, recursive := true) FROM (
    SELECT [{'feature': 'home_sp_sierra_std', 'value': CAST(home_sp_sierra_std AS DOUBLE)},
        {'feature': 'home_sp_fip_30d', 'value': CAST(home_sp_fip_30d AS DOUBLE)},
        {'feature': 'home_sp_k_minus_bb_14d', 'value': CAST(home_sp_k_minus_bb_14d AS DOUBLE)},
        {'feature': 'home_sp_rest_days', 'value': CAST(home_sp_rest_days AS DOUBLE)},
        {'feature': 'home_sp_last_pitch_count', 'value': CAST(home_sp_last_pitch_count AS DOUBLE)},
        {'feature': 'away_sp_sierra_std', 'value': CAST(away_sp_sierra_std AS DOUBLE)},
        {'feature': 'away_sp_fip_30d', 'value': CAST(away_sp_fip_30d AS DOUBLE)},
        {'feature': 'away_sp_k_minus_bb_14d', 'value': CAST(away_sp_k_minus_bb_14d AS DOUBLE)},
        {'feature': 'away_sp_rest_days', 'value': CAST(away_sp_rest_days AS DOUBLE)},
        {'feature': 'away_sp_last_pitch_count', 'value': CAST(away_sp_last_pitch_count AS DOUBLE)},
        {'feature': 'home_team_wrc_plus_14d_split', 'value': CAST(home_team_wrc_plus_14d_split AS DOUBLE)},
        {'feature': 'home_team_woba_std_split', 'value': CAST(home_team_woba_std_split AS DOUBLE)},
        {'feature': 'home_team_k_pct_14d', 'value': CAST(home_team_k_pct_14d AS DOUBLE)},
        {'feature': 'home_team_iso_14d', 'value': CAST(home_team_iso_14d AS DOUBLE)},
        {'feature': 'away_team_wrc_plus_14d_split', 'value': CAST(away_team_wrc_plus_14d_split AS DOUBLE)},
        {'feature': 'away_team_woba_std_split', 'value': CAST(away_team_woba_std_split AS DOUBLE)},
        {'feature': 'away_team_k_pct_14d', 'value': CAST(away_team_k_pct_14d AS DOUBLE)},
        {'feature': 'away_team_iso_14d', 'value': CAST(away_team_iso_14d AS DOUBLE)},
        {'feature': 'home_bullpen_pitch_count_3d', 'value': CAST(home_bullpen_pitch_count_3d AS DOUBLE)},
        {'feature': 'home_bullpen_xfip_14d', 'value': CAST(home_bullpen_xfip_14d AS DOUBLE)},
        {'feature': 'home_closer_unavailable', 'value': CAST(home_closer_unavailable AS DOUBLE)},
        {'feature': 'away_bullpen_pitch_count_3d', 'value': CAST(away_bullpen_pitch_count_3d AS DOUBLE)},
        {'feature': 'away_bullpen_xfip_14d', 'value': CAST(away_bullpen_xfip_14d AS DOUBLE)},
        {'feature': 'away_closer_unavailable', 'value': CAST(away_closer_unavailable AS DOUBLE)},
        {'feature': 'park_factor_runs', 'value': CAST(park_factor_runs AS DOUBLE)},
        {'feature': 'park_factor_hr', 'value': CAST(park_factor_hr AS DOUBLE)},
        {'feature': 'weather_temp_f', 'value': CAST(weather_temp_f AS DOUBLE)},
        {'feature': 'weather_wind_mph', 'value': CAST(weather_wind_mph AS DOUBLE)},
        {'feature': 'home_travel_fatigue', 'value': CAST(home_travel_fatigue AS DOUBLE)},
        {'feature': 'away_travel_fatigue', 'value': CAST(away_travel_fatigue AS DOUBLE)}] AS v
    FROM training))
SELECT feature, CAST(count(*) - count(value) AS BIGINT) AS null_count,
       (count(*) - count(value)) / count(*) AS null_share,
       (count(*) - count(value)) / count(*) > 0.10 AS flagged
FROM long GROUP BY feature
