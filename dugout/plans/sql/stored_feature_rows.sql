-- Feature rows as the feature store keeps them: doubles to six places, plus season.
WITH f AS ({{ game_feature_rows }})
SELECT game_id,
       game_date,
       round(home_sp_sierra_std, 6) AS home_sp_sierra_std,
       round(home_sp_fip_30d, 6) AS home_sp_fip_30d,
       round(home_sp_k_minus_bb_14d, 6) AS home_sp_k_minus_bb_14d,
       home_sp_handedness,
       home_sp_rest_days,
       home_sp_last_pitch_count,
       round(away_sp_sierra_std, 6) AS away_sp_sierra_std,
       round(away_sp_fip_30d, 6) AS away_sp_fip_30d,
       round(away_sp_k_minus_bb_14d, 6) AS away_sp_k_minus_bb_14d,
       away_sp_handedness,
       away_sp_rest_days,
       away_sp_last_pitch_count,
       round(home_team_wrc_plus_14d_split, 6) AS home_team_wrc_plus_14d_split,
       round(home_team_woba_std_split, 6) AS home_team_woba_std_split,
       round(home_team_k_pct_14d, 6) AS home_team_k_pct_14d,
       round(home_team_iso_14d, 6) AS home_team_iso_14d,
       round(away_team_wrc_plus_14d_split, 6) AS away_team_wrc_plus_14d_split,
       round(away_team_woba_std_split, 6) AS away_team_woba_std_split,
       round(away_team_k_pct_14d, 6) AS away_team_k_pct_14d,
       round(away_team_iso_14d, 6) AS away_team_iso_14d,
       home_bullpen_pitch_count_3d,
       round(home_bullpen_xfip_14d, 6) AS home_bullpen_xfip_14d,
       home_closer_unavailable,
       away_bullpen_pitch_count_3d,
       round(away_bullpen_xfip_14d, 6) AS away_bullpen_xfip_14d,
       away_closer_unavailable,
       round(park_factor_runs, 6) AS park_factor_runs,
       round(park_factor_hr, 6) AS park_factor_hr,
       round(weather_temp_f, 6) AS weather_temp_f,
       round(weather_wind_mph, 6) AS weather_wind_mph,
       weather_wind_dir,
       home_travel_fatigue,
       away_travel_fatigue,
       target_home_win,
       CAST(year(CAST(game_date AS DATE)) AS BIGINT) AS season
FROM f
