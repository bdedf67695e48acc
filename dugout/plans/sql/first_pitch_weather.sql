-- Weather of the hour in which each counted landed game starts, wind as seen from home plate.
WITH latest AS (
    SELECT DISTINCT ON (game_id) * FROM game_feed ORDER BY game_id, batch_id DESC, pos DESC),
games AS (
    SELECT CAST(game_id AS VARCHAR) AS game_id, CAST(venue_id AS VARCHAR) AS venue_id,
        TRY_CAST(replace(replace(game_datetime, 'Z', ''), '+00:00', '') AS TIMESTAMP) AS start
    FROM latest WHERE game_type IN ('R', 'F', 'D', 'L', 'W')),
joined AS (
    SELECT g.game_id, g.venue_id IN ('12', '14', '15', '32', '680', '2392', '4169', '5325') AS roofed,
        c.lat, h.obs_date IS NOT NULL AS observed,
        CASE WHEN isnan(h.temp) THEN NULL ELSE h.temp END AS temp,
        round(COALESCE(CASE WHEN isnan(h.wspd) THEN NULL ELSE h.wspd END, 0) * 0.621371, 1) AS mph,
        CASE WHEN isnan(h.wdir) OR isnan(o.bearing) THEN NULL
            ELSE ((h.wdir - o.bearing) % 360 + 360) % 360 END AS angle
    FROM games g LEFT JOIN ({{ venue_coordinates }}) c USING (venue_id)
    LEFT JOIN (SELECT DISTINCT * FROM hourly_observations) h ON h.lat = c.lat AND h.lon = c.lon
        AND h.obs_date = CAST(g.start AS DATE) AND h.obs_hour = hour(g.start)
    LEFT JOIN park_orientation o ON o.venue_id = g.venue_id)
SELECT game_id,
    CASE WHEN roofed OR NOT observed THEN 0.0 ELSE round(COALESCE(temp, 0) * 9 / 5 + 32, 1) END AS temp_f,
    CASE WHEN roofed OR NOT observed THEN 0.0 ELSE mph END AS wind_mph,
    CASE WHEN roofed OR NOT observed OR angle IS NULL OR mph = 0 THEN 'None'
        WHEN angle < 45 OR angle >= 315 THEN 'In' WHEN angle < 135 THEN 'Cross R-L'
        WHEN angle < 225 THEN 'Out' ELSE 'Cross L-R' END AS wind_dir
FROM joined WHERE roofed OR lat IS NOT NULL
