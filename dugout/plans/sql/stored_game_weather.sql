-- The weather table: each kept game's weather with its season.
SELECT w.game_id, CAST(year(CAST(g.game_date AS DATE)) AS BIGINT) AS season, w.temp_f, w.wind_mph, w.wind_dir
FROM ({{ game_weather }}) w JOIN game_logs g ON g.game_id = w.game_id
