-- Rows per stored game table and season, exact repeats included.
SELECT 'game_logs' AS table_name, season, count(*) AS rows FROM game_logs GROUP BY season
UNION ALL
SELECT 'pitcher_game_logs', season, count(*) FROM pitcher_game_logs GROUP BY season
UNION ALL
SELECT 'team_batting', season, count(*) FROM team_batting GROUP BY season
UNION ALL
SELECT 'schedules', season, count(*) FROM schedules GROUP BY season
