-- The latest box score of each game whose latest schedule row is a counted final.
WITH latest AS (
    SELECT * FROM game_feed
    QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY batch_id DESC, pos DESC) = 1),
box AS (
    SELECT * FROM boxscores
    QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY batch_id DESC, pos DESC) = 1)
SELECT CAST(l.game_id AS VARCHAR) AS game_id, l.game_date,
       CAST(year(CAST(l.game_date AS DATE)) AS BIGINT) AS season, b.batch_id, b.pos
FROM latest l JOIN box b ON b.game_id = CAST(l.game_id AS VARCHAR)
WHERE l.status = 'Final' AND l.game_type IN ('R', 'F', 'D', 'L', 'W')
