-- Game-day weather per stored game; roofed and unobserved venues read (0, 0, 'None').
-- Several observations of one place and day keep the greatest reading.
WITH c AS ({{ venue_coordinates }}),
o AS (
    SELECT lat, lon, obs_date,
           round_even(COALESCE(CASE WHEN isnan(tavg) THEN NULL ELSE tavg END,
                               CASE WHEN isnan(tmax) THEN NULL ELSE tmax END, 0.0) * 9 / 5 + 32, 1) AS temp_f,
           round_even(COALESCE(CASE WHEN isnan(wspd) THEN NULL ELSE wspd END, 0.0) * 0.621371, 1) AS wind_mph,
           (['N', 'NNE', 'NE', 'ENE', 'E', 'ESE', 'SE', 'SSE', 'S', 'SSW', 'SW', 'WSW', 'W', 'WNW', 'NW', 'NNW'])
               [CAST(round_even(COALESCE(CASE WHEN isnan(wdir) THEN NULL ELSE wdir END, 0.0) / 22.5, 0) AS BIGINT) % 16 + 1] AS wind_dir
    FROM observations
    QUALIFY row_number() OVER (PARTITION BY lat, lon, obs_date
                               ORDER BY temp_f DESC, wind_mph DESC, wind_dir DESC) = 1)
SELECT g.game_id,
       CASE WHEN g.venue_id IN ('12', '14', '15', '32', '680', '2392', '4169', '5325') OR o.lat IS NULL THEN 0.0 ELSE o.temp_f END AS temp_f,
       CASE WHEN g.venue_id IN ('12', '14', '15', '32', '680', '2392', '4169', '5325') OR o.lat IS NULL THEN 0.0 ELSE o.wind_mph END AS wind_mph,
       CASE WHEN g.venue_id IN ('12', '14', '15', '32', '680', '2392', '4169', '5325') OR o.lat IS NULL THEN 'None' ELSE o.wind_dir END AS wind_dir
FROM game_logs g
LEFT JOIN c ON c.venue_id = g.venue_id
LEFT JOIN o ON o.lat = c.lat AND o.lon = c.lon AND o.obs_date = CAST(g.game_date AS DATE)
WHERE g.venue_id IN ('12', '14', '15', '32', '680', '2392', '4169', '5325') OR c.lat IS NOT NULL
