-- Stored games built from landed schedule rows and probable pitchers.
WITH kept AS (
    SELECT * FROM game_feed
    WHERE game_type IN ('R', 'F', 'D', 'L', 'W')
      AND status IN ('Final', 'Scheduled', 'Pre-Game', 'Preview', 'Warmup')
    QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY batch_id DESC, pos DESC) = 1),
d AS (
    SELECT batch_id, pos, generate_subscripts(dates, 1) AS di, unnest(dates) AS dt
    FROM probable_feed),
g AS (
    SELECT batch_id, pos, di, generate_subscripts(dt.games, 1) AS gi, unnest(dt.games) AS g
    FROM d),
p AS (
    SELECT CAST(g.gamePk AS VARCHAR) AS game_id,
           COALESCE(CAST(g.teams.home.probablePitcher.id AS VARCHAR), '') AS home_sp_id,
           COALESCE(CAST(g.teams.away.probablePitcher.id AS VARCHAR), '') AS away_sp_id
    FROM g WHERE g.gamePk IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY g.gamePk ORDER BY batch_id DESC, pos DESC, di DESC, gi DESC) = 1)
SELECT CAST(k.game_id AS VARCHAR) AS game_id, k.game_date,
       CAST(year(CAST(k.game_date AS DATE)) AS BIGINT) AS season,
       k.home_name AS home_team, k.away_name AS away_team,
       CASE WHEN k.status = 'Final' THEN COALESCE(k.home_score, 0) END AS home_score,
       CASE WHEN k.status = 'Final' THEN COALESCE(k.away_score, 0) END AS away_score,
       k.venue_name, CAST(k.venue_id AS VARCHAR) AS venue_id,
       COALESCE(p.home_sp_id, '') AS home_sp_id, COALESCE(p.away_sp_id, '') AS away_sp_id,
       k.status
FROM kept k LEFT JOIN p ON p.game_id = CAST(k.game_id AS VARCHAR)
