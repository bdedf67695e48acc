-- One schedule row per team and date; the last landing (home before away) wins.
WITH s AS (
    SELECT home_name AS team, game_date, venue_name, batch_id, pos, 0 AS side_pos
    FROM game_feed WHERE game_type IN ('R', 'F', 'D', 'L', 'W')
    UNION ALL
    SELECT away_name AS team, game_date, venue_name, batch_id, pos, 1 AS side_pos
    FROM game_feed WHERE game_type IN ('R', 'F', 'D', 'L', 'W'))
SELECT team, game_date, venue_name, '' AS venue_tz,
       CAST(year(CAST(game_date AS DATE)) AS BIGINT) AS season
FROM s
QUALIFY row_number() OVER (PARTITION BY team, game_date ORDER BY batch_id DESC, pos DESC, side_pos DESC) = 1
