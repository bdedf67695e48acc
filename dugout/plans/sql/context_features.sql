-- Each game's park factors, game-day weather and both sides' travel fatigue.
WITH park AS ({{ game_park_factors }}),
weather AS ({{ game_weather_features }}),
travel AS ({{ game_travel_fatigue }})
SELECT g.game_id, p.park_factor_runs, p.park_factor_hr,
       w.weather_temp_f, w.weather_wind_mph, w.weather_wind_dir,
       t.home_travel_fatigue, t.away_travel_fatigue
FROM game_logs g
LEFT JOIN park p ON p.game_id = g.game_id
LEFT JOIN weather w ON w.game_id = g.game_id
LEFT JOIN travel t ON t.game_id = g.game_id
