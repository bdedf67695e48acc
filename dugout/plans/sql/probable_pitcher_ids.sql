-- One starter-id pair per game: the last entry walking landings, dates and games in order.
WITH d AS (
    SELECT batch_id, pos, generate_subscripts(dates, 1) AS di, unnest(dates) AS dt
    FROM probable_feed),
g AS (
    SELECT batch_id, pos, di, generate_subscripts(dt.games, 1) AS gi, unnest(dt.games) AS g
    FROM d)
SELECT CAST(g.gamePk AS VARCHAR) AS game_id,
       COALESCE(CAST(g.teams.home.probablePitcher.id AS VARCHAR), '') AS home_sp_id,
       COALESCE(CAST(g.teams.away.probablePitcher.id AS VARCHAR), '') AS away_sp_id
FROM g
WHERE g.gamePk IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY g.gamePk ORDER BY batch_id DESC, pos DESC, di DESC, gi DESC) = 1
