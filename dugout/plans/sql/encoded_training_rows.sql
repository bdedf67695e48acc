-- Training rows with one indicator column per known hand and wind direction.
SELECT * EXCLUDE (home_sp_handedness, away_sp_handedness, weather_wind_dir),
    CAST(home_sp_handedness = 'L' AS DOUBLE) AS home_sp_handedness_L,
    CAST(home_sp_handedness = 'R' AS DOUBLE) AS home_sp_handedness_R,
    CAST(away_sp_handedness = 'L' AS DOUBLE) AS away_sp_handedness_L,
    CAST(away_sp_handedness = 'R' AS DOUBLE) AS away_sp_handedness_R,
    CAST(weather_wind_dir = 'In' AS DOUBLE) AS weather_wind_dir_In,
    CAST(weather_wind_dir = 'Out' AS DOUBLE) AS weather_wind_dir_Out,
    CAST(weather_wind_dir = 'Cross L-R' AS DOUBLE) AS weather_wind_dir_Cross_L_R,
    CAST(weather_wind_dir = 'Cross R-L' AS DOUBLE) AS weather_wind_dir_Cross_R_L,
    CAST(weather_wind_dir = 'None' AS DOUBLE) AS weather_wind_dir_None
FROM ({{ training_rows }})
