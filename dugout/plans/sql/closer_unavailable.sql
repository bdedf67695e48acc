-- 1 when the side's team had a closer pitch on each of the two previous days.
WITH c AS (
    SELECT DISTINCT team, season, CAST(game_date AS DATE) AS d
    FROM pitcher_game_logs WHERE role IN ('RP', 'CL') AND is_closer),
s AS (
    SELECT game_id, season, CAST(game_date AS DATE) AS d, home_team AS team, 'home' AS side FROM game_logs
    UNION ALL
    SELECT game_id, season, CAST(game_date AS DATE) AS d, away_team AS team, 'away' AS side FROM game_logs)
SELECT s.game_id, s.side, s.team,
       CASE WHEN EXISTS (SELECT 1 FROM c WHERE c.team = s.team AND c.season = s.season AND c.d = s.d - 1)
             AND EXISTS (SELECT 1 FROM c WHERE c.team = s.team AND c.season = s.season AND c.d = s.d - 2)
            THEN 1 ELSE 0 END AS closer_unavailable
FROM s
